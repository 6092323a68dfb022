-- uses: folded_lines
SELECT paid_at::DATE AS paid_on, doi_tuong,
    count(*) AS lines,
    coalesce(sum(so_tien), 0) AS billed,
    coalesce(sum(mien_giam), 0) AS waived,
    coalesce(sum(thuc_thu), 0) AS collected
FROM folded_lines
GROUP BY ALL
