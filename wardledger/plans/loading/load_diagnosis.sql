-- The inserted rows without their ids.
WITH proposed AS (
    SELECT visit_id, chuan_doan, ma_icd, chuan_doan_kem_theo, ma_icd_kem_theo, xu_tri
    FROM billing_lines JOIN stored_visits USING (ma_bn, so_bien_lai)
), pooled AS (
    SELECT *, [chuan_doan, ma_icd, chuan_doan_kem_theo, ma_icd_kem_theo, xu_tri] AS spelling
    FROM (FROM stored_diagnosis UNION ALL BY NAME FROM proposed)
)
SELECT * EXCLUDE (diagnosis_id, spelling)
FROM pooled
WHERE coalesce(list_max([length(rtrim(t, ' ')) FOR t IN spelling]), 0) <= 255
QUALIFY diagnosis_id IS NULL AND row_number() OVER (
    PARTITION BY visit_id, [lower(rtrim(t, ' ')) FOR t IN spelling]
    ORDER BY diagnosis_id NULLS LAST, spelling) = 1
