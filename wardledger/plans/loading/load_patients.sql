WITH versions AS (
    SELECT ma_bn, ho_va_ten, nam_sinh, phai, dia_chi, dien_thoai, so_the, ma_kcb,
        [lower(rtrim(t, ' ')) FOR t IN [ho_va_ten, phai, dia_chi, dien_thoai, so_the]] AS texts
    FROM billing_lines ANTI JOIN stored_patients USING (ma_bn)
    WHERE ma_bn IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ma_bn, texts, nam_sinh, ma_kcb
        ORDER BY ho_va_ten, phai, dia_chi, dien_thoai, so_the) = 1
)
SELECT * EXCLUDE (texts)
FROM versions
QUALIFY count(*) OVER (PARTITION BY ma_bn) = 1
    AND ho_va_ten IS NOT NULL
    AND list_max([length(t) FOR t IN texts]) <= 255
