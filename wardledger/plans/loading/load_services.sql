-- uses: folded_services
WITH versions AS (
    SELECT ma_dv, ten_dich_vu, dvt, loai_vien_phi, nhom_vien_phi, gia_goc, gia_mua, gia_ban,
        [lower(rtrim(t, ' ')) FOR t IN [ma_dv, ten_dich_vu, dvt, loai_vien_phi, nhom_vien_phi]]
            AS texts
    FROM billing_lines
    WHERE ma_dv IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY texts, gia_goc, gia_mua, gia_ban
        ORDER BY ma_dv, ten_dich_vu, dvt, loai_vien_phi, nhom_vien_phi) = 1
)
SELECT * EXCLUDE (texts)
FROM versions
WHERE texts[1] NOT IN (SELECT ma_dv FROM folded_services)
QUALIFY count(*) OVER (PARTITION BY texts[1]) = 1
    AND ten_dich_vu IS NOT NULL
    AND length(texts[1]) <= 50
    AND list_max([length(t) FOR t IN texts]) <= 255
