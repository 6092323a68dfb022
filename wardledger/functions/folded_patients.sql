-- The stored patients with all text folded.
SELECT ma_bn, lower(rtrim(ho_va_ten, ' ')) AS ho_va_ten, nam_sinh,
    lower(rtrim(COLUMNS(['phai', 'dia_chi', 'dien_thoai', 'so_the']), ' ')), ma_kcb
FROM stored_patients
