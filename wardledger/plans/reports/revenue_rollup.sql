-- uses: stored_charges, folded_services
WITH described AS (
    SELECT *, date_trunc('month', ngay_thu)::DATE AS paid_month
    FROM stored_charges
    LEFT JOIN stored_receipts USING (so_bien_lai)
    LEFT JOIN folded_services USING (ma_dv)
)
SELECT (3 - bit_count(grouping(paid_month, nhom_vien_phi, loai_vien_phi)))::INT AS depth,
    paid_month, nhom_vien_phi, loai_vien_phi,
    count(*) AS charges,
    coalesce(sum(so_tien), 0) AS billed,
    coalesce(sum(mien_giam), 0) AS waived,
    coalesce(sum(thuc_thu), 0) AS collected
FROM described
GROUP BY ROLLUP (paid_month, nhom_vien_phi, loai_vien_phi)
