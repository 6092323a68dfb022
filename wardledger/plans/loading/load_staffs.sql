-- uses: folded_staffs
-- The inserted rows without their ids.
SELECT min(spelling) AS staff_name
FROM (
    SELECT unnest([nguoi_thu, bac_si_chi_dinh, bac_si_thuc_hien, nguoi_tiep_nhan]) AS spelling
    FROM billing_lines
)
WHERE length(rtrim(spelling, ' ')) <= 255
    AND lower(rtrim(spelling, ' ')) NOT IN (SELECT name FROM folded_staffs)
GROUP BY lower(rtrim(spelling, ' '))
