-- uses: folded_staffs
-- The inserted rows without their ids.
WITH proposed AS (
    SELECT ma_bn, so_bien_lai,
        ordering.staff_id AS bac_si_chi_dinh_id,
        performing.staff_id AS bac_si_thuc_hien_id,
        receiving.staff_id AS nguoi_tiep_nhan_id,
        khoa_phong_chi_dinh, doi_tuong
    FROM billing_lines
    JOIN folded_staffs ordering ON lower(rtrim(bac_si_chi_dinh, ' ')) = ordering.name
    JOIN folded_staffs receiving ON lower(rtrim(nguoi_tiep_nhan, ' ')) = receiving.name
    LEFT JOIN folded_staffs performing ON lower(rtrim(bac_si_thuc_hien, ' ')) = performing.name
    WHERE ma_bn IS NOT NULL AND so_bien_lai IS NOT NULL
), pooled AS (
    SELECT *, [lower(rtrim(t, ' ')) FOR t IN [khoa_phong_chi_dinh, doi_tuong]] AS texts
    FROM (FROM stored_visits UNION ALL BY NAME FROM proposed)
)
SELECT * EXCLUDE (visit_id, texts)
FROM pooled
WHERE coalesce(list_max([length(t) FOR t IN texts]), 0) <= 255
QUALIFY visit_id IS NULL AND row_number() OVER (
    PARTITION BY ma_bn, so_bien_lai, bac_si_chi_dinh_id, bac_si_thuc_hien_id, nguoi_tiep_nhan_id,
        texts
    ORDER BY visit_id NULLS LAST, khoa_phong_chi_dinh, doi_tuong) = 1
