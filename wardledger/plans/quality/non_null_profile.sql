SELECT count(*) AS total_rows, count(COLUMNS('.*')) AS "non_null_\0"
FROM (
    SELECT ma_bn, ma_dv, so_bien_lai, nguoi_thu, bac_si_chi_dinh, bac_si_thuc_hien, nguoi_tiep_nhan
    FROM billing_lines
)
