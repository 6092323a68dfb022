-- uses: folded_lines
-- The distinct charges on the lines.
SELECT DISTINCT so_bien_lai, ma_bn, ma_dv, so_luong, so_tien, thuc_thu, waived AS mien_giam
FROM folded_lines
WHERE so_bien_lai IS NOT NULL AND ma_bn IS NOT NULL AND ma_dv IS NOT NULL
