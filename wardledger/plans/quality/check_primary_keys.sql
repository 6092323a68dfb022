-- uses: folded_lines, folded_services
WITH services AS (
    SELECT ma_dv, ten_dich_vu, dvt, loai_vien_phi, nhom_vien_phi, gia_goc, gia_mua, gia_ban
    FROM folded_lines
    EXCEPT FROM folded_services
), patients AS (
    SELECT DISTINCT ma_bn, ho_va_ten, nam_sinh, phai, dia_chi, dien_thoai, so_the, ma_kcb
    FROM folded_lines ANTI JOIN stored_patients USING (ma_bn)
), receipts AS (
    SELECT DISTINCT so_bien_lai, paid_at, nguoi_thu, admitted_at, discharged_at
    FROM folded_lines ANTI JOIN stored_receipts USING (so_bien_lai)
    WHERE nguoi_thu IS NOT NULL
), versions (table_name, key_value, stored) AS (
    SELECT 'Services', ma_dv, ma_dv IN (SELECT ma_dv FROM folded_services) FROM services
    UNION ALL SELECT 'Patients', ma_bn::VARCHAR, false FROM patients
    UNION ALL SELECT 'Receipts', so_bien_lai::VARCHAR, false FROM receipts
)
SELECT table_name, key_value, stored::BIGINT AS stored_rows, count(*) AS new_versions
FROM versions
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING stored_rows + new_versions > 1
