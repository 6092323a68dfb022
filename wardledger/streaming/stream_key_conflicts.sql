-- uses: folded_lines
WITH debuts (table_name, key_value, debut) AS (
    SELECT 'Patients', ma_bn::VARCHAR, min(batch_date)
    FROM folded_lines
    GROUP BY ma_bn, ho_va_ten, nam_sinh, phai, dia_chi, dien_thoai, so_the, ma_kcb
    UNION ALL
    SELECT 'Services', ma_dv, min(batch_date)
    FROM folded_lines
    GROUP BY ma_dv, ten_dich_vu, dvt, loai_vien_phi, nhom_vien_phi, gia_goc, gia_mua, gia_ban
)
SELECT table_name, key_value, count(*) AS versions,
    min(debut) AS first_batch, list(debut ORDER BY debut)[2] AS conflict_batch
FROM debuts
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING versions > 1
