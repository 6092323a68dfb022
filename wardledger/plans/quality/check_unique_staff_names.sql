SELECT lower(rtrim(staff_name, ' ')) AS name,
    list_sort(list(DISTINCT staff_name)) AS spellings,
    count(*) - count(staff_id) AS mentions,
    max(staff_id) AS staff_id
FROM (
    FROM stored_staffs
    UNION ALL BY NAME
    SELECT unnest([nguoi_thu, bac_si_chi_dinh, bac_si_thuc_hien, nguoi_tiep_nhan]) AS staff_name
    FROM billing_lines
)
GROUP BY name
HAVING count(DISTINCT staff_name) > 1
