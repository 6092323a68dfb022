WITH used (table_name, column_name, parent_table, value) AS (
    SELECT 'Receipts', 'nguoi_thu_id', 'Staffs', nguoi_thu_id::VARCHAR FROM stored_receipts
    UNION ALL
    SELECT 'Visits', column_name,
        CASE column_name
            WHEN 'ma_bn' THEN 'Patients' WHEN 'so_bien_lai' THEN 'Receipts' ELSE 'Staffs'
        END,
        value::VARCHAR
    FROM stored_visits UNPIVOT (value FOR column_name IN (
        ma_bn, so_bien_lai, bac_si_chi_dinh_id, bac_si_thuc_hien_id, nguoi_tiep_nhan_id))
    UNION ALL
    SELECT 'Diagnosis', 'visit_id', 'Visits', visit_id::VARCHAR FROM stored_diagnosis
    UNION ALL
    SELECT 'ServiceDetails', 'visit_id', 'Visits', visit_id::VARCHAR FROM stored_service_details
    UNION ALL
    SELECT 'ServiceDetails', 'ma_dv', 'Services', lower(rtrim(ma_dv, ' '))
    FROM stored_service_details
), present (parent_table, value) AS (
    SELECT 'Staffs', staff_id::VARCHAR FROM stored_staffs
    UNION ALL SELECT 'Patients', ma_bn::VARCHAR FROM stored_patients
    UNION ALL SELECT 'Receipts', so_bien_lai::VARCHAR FROM stored_receipts
    UNION ALL SELECT 'Visits', visit_id::VARCHAR FROM stored_visits
    UNION ALL SELECT 'Services', lower(rtrim(ma_dv, ' ')) FROM stored_services
)
SELECT table_name, column_name, parent_table, value AS missing_value, count(*) AS child_rows
FROM used ANTI JOIN present USING (parent_table, value)
WHERE value IS NOT NULL
GROUP BY ALL
