SELECT * FROM stored_service_details
WHERE visit_id IN (SELECT visit_id FROM stored_visits JOIN billing_lines USING (ma_bn, so_bien_lai))
