SELECT so_bien_lai, problem, ngay_thu, ngay_vao, ngay_ra
FROM (
    SELECT *, 'placeholder' AS problem FROM stored_receipts
    WHERE year(ngay_vao) < 1901 OR year(ngay_ra) < 1901
    UNION ALL
    SELECT *, 'discharged_before_admission' FROM stored_receipts WHERE ngay_ra < ngay_vao
    UNION ALL
    SELECT *, 'paid_before_admission' FROM stored_receipts WHERE ngay_thu::DATE < ngay_vao::DATE
)
