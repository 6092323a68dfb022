-- uses: folded_lines
WITH fated AS (
    SELECT batch_date, thuc_thu,
        CASE
            WHEN ma_bn IS NULL THEN 'no_patient'
            WHEN so_bien_lai IS NULL THEN 'no_receipt'
            WHEN ma_dv IS NULL THEN 'no_service'
            WHEN count(bac_si_chi_dinh || nguoi_tiep_nhan) OVER bill = 0 THEN 'no_visit'
            WHEN row_number() OVER charge = 1 THEN 'kept'
            ELSE 'collapsed'
        END AS fate
    FROM folded_lines
    WINDOW bill AS (PARTITION BY ma_bn, so_bien_lai),
        charge AS (
            PARTITION BY ma_bn, so_bien_lai, ma_dv, so_luong, so_tien, thuc_thu, waived
            ORDER BY batch_date)
)
SELECT batch_date, fate, count(*) AS lines, coalesce(sum(thuc_thu), 0) AS collected
FROM fated
GROUP BY ALL
