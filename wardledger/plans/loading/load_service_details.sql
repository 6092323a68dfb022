-- uses: folded_services
-- The inserted rows without their ids.
WITH proposed AS (
    SELECT visit_id, ma_dv, so_bien_lai, so_luong, so_tien, thuc_thu,
        coalesce(mien_giam, 0) AS mien_giam
    FROM billing_lines JOIN stored_visits USING (ma_bn, so_bien_lai)
    WHERE lower(rtrim(ma_dv, ' ')) IN (SELECT ma_dv FROM folded_services)
        AND length(rtrim(ma_dv, ' ')) <= 50
)
SELECT * EXCLUDE (detail_id)
FROM (FROM stored_service_details UNION ALL BY NAME FROM proposed)
QUALIFY detail_id IS NULL AND row_number() OVER (
    PARTITION BY visit_id, lower(rtrim(ma_dv, ' ')), so_bien_lai, so_luong, so_tien, thuc_thu,
        mien_giam
    ORDER BY detail_id NULLS LAST, ma_dv) = 1
