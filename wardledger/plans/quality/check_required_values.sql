-- uses: folded_lines, folded_services
WITH new_receipts AS (
    FROM folded_lines ANTI JOIN stored_receipts USING (so_bien_lai)
), checks (table_name, column_name, key_value, missing) AS (
    SELECT 'Patients', 'ho_va_ten', ma_bn::VARCHAR, ho_va_ten IS NULL
    FROM folded_lines ANTI JOIN stored_patients USING (ma_bn)
    UNION ALL
    SELECT 'Services', 'ten_dich_vu', ma_dv, ten_dich_vu IS NULL
    FROM folded_lines ANTI JOIN folded_services USING (ma_dv)
    UNION ALL
    SELECT 'Receipts', 'ngay_thu', so_bien_lai::VARCHAR, paid_at IS NULL FROM new_receipts
    UNION ALL
    SELECT 'Receipts', 'nguoi_thu', so_bien_lai::VARCHAR, nguoi_thu IS NULL FROM new_receipts
)
SELECT table_name, column_name, key_value,
    count(*) FILTER (missing) AS missing_lines, count(*) AS total_lines
FROM checks
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING missing_lines > 0
