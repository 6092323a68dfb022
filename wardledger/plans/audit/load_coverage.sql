-- uses: folded_lines
WITH staged AS (
    SELECT DISTINCT so_bien_lai, ma_dv, so_luong, so_tien, thuc_thu, waived FROM folded_lines
), arrived AS (
    FROM staged
    INTERSECT
    SELECT so_bien_lai, lower(rtrim(ma_dv, ' ')), so_luong, so_tien, thuc_thu,
        coalesce(mien_giam, 0)
    FROM stored_service_details
), counted AS (
    SELECT so_bien_lai, count(ma_dv) AS charges,
        (SELECT count(*) FROM arrived a WHERE a.so_bien_lai = s.so_bien_lai) AS stored_charges,
        (SELECT count(*) FROM stored_visits v WHERE v.so_bien_lai = s.so_bien_lai) AS visits
    FROM staged s
    WHERE so_bien_lai IS NOT NULL
    GROUP BY so_bien_lai
)
SELECT *,
    CASE
        WHEN so_bien_lai NOT IN (SELECT so_bien_lai FROM stored_receipts) THEN 'no_receipt'
        WHEN visits = 0 THEN 'no_visits'
        WHEN stored_charges = charges THEN 'complete'
        WHEN stored_charges = 0 THEN 'no_charges'
        ELSE 'partial'
    END AS progress
FROM counted
