SELECT * FROM (VALUES
    ('Staffs', (SELECT count(*) FROM stored_staffs)),
    ('Services', (SELECT count(*) FROM stored_services)),
    ('Patients', (SELECT count(*) FROM stored_patients)),
    ('Receipts', (SELECT count(*) FROM stored_receipts)),
    ('Visits', (SELECT count(*) FROM stored_visits)),
    ('Diagnosis', (SELECT count(*) FROM stored_diagnosis)),
    ('ServiceDetails', (SELECT count(*) FROM stored_service_details))
) AS sizes (table_name, rows_count)
