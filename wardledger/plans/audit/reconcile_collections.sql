-- uses: folded_lines
WITH visits AS (
    SELECT ma_bn, so_bien_lai,
        count(DISTINCT [
            bac_si_chi_dinh, bac_si_thuc_hien, nguoi_tiep_nhan, khoa_phong_chi_dinh, doi_tuong
        ]) AS visits
    FROM folded_lines
    WHERE bac_si_chi_dinh IS NOT NULL AND nguoi_tiep_nhan IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT so_bien_lai, coalesce(thuc_thu, 0) AS amount, visits,
        visits IS NULL OR ma_dv IS NULL AS is_lost,
        row_number() OVER (
            PARTITION BY ma_bn, so_bien_lai, ma_dv, so_luong, so_tien, thuc_thu, waived
        ) = 1 AS is_first
    FROM folded_lines LEFT JOIN visits USING (ma_bn, so_bien_lai)
)
SELECT so_bien_lai,
    sum(amount) AS staged,
    sum(if(is_lost, amount, 0)) AS lost,
    sum(if(NOT is_lost AND NOT is_first, amount, 0)) AS collapsed,
    sum(if(NOT is_lost AND is_first, amount * (visits - 1), 0)) AS multiplied,
    sum(if(NOT is_lost AND is_first, amount * visits, 0)) AS normalized
FROM marked
GROUP BY so_bien_lai
