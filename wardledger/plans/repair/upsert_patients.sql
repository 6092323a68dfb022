-- uses: timed_lines, folded_patients
WITH latest AS (
    SELECT ma_bn, ho_va_ten, nam_sinh, phai, dia_chi, dien_thoai, so_the, ma_kcb,
        [lower(rtrim(t, ' ')) FOR t IN [ho_va_ten, phai, dia_chi, dien_thoai, so_the]] AS texts
    FROM timed_lines
    WHERE ma_bn IS NOT NULL AND ho_va_ten IS NOT NULL
        AND list_max([length(t) FOR t IN texts]) <= 255
    QUALIFY row_number() OVER (
        PARTITION BY ma_bn
        ORDER BY batch_date DESC, paid_at DESC NULLS LAST, ho_va_ten, nam_sinh NULLS FIRST,
            phai NULLS FIRST, dia_chi NULLS FIRST, dien_thoai NULLS FIRST, so_the NULLS FIRST,
            ma_kcb NULLS FIRST) = 1
), changed AS (
    SELECT latest.* EXCLUDE (texts), if(known.ma_bn IS NULL, 'inserted', 'updated') AS action
    FROM latest LEFT JOIN folded_patients known ON latest.ma_bn = known.ma_bn
    WHERE latest.nam_sinh IS DISTINCT FROM known.nam_sinh
        OR latest.ma_kcb IS DISTINCT FROM known.ma_kcb
        OR texts IS DISTINCT FROM
            [known.ho_va_ten, known.phai, known.dia_chi, known.dien_thoai, known.so_the]
)
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored_patients ANTI JOIN changed USING (ma_bn)
