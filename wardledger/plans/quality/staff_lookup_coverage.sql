-- uses: line_cells, folded_staffs
SELECT batch_date, column_name AS role,
    count(*) - count(value) AS null_lines,
    count(staff_id) AS matched_lines,
    count(value) - count(staff_id) AS unknown_lines,
    count(DISTINCT value) FILTER (staff_id IS NULL) AS unknown_names
FROM line_cells LEFT JOIN folded_staffs ON value = name
WHERE column_name IN ('nguoi_thu', 'bac_si_chi_dinh', 'bac_si_thuc_hien', 'nguoi_tiep_nhan')
GROUP BY batch_date, column_name
