-- Each stored charge with each distinct visit that it is stored under.
SELECT DISTINCT d.so_bien_lai, v.ma_bn, lower(rtrim(ma_dv, ' ')) AS ma_dv,
    so_luong, so_tien, thuc_thu, mien_giam, visit_id
FROM stored_service_details d JOIN stored_visits v USING (visit_id)
