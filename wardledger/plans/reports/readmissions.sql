-- uses: inpatient_stays
WITH stays AS (
    SELECT DISTINCT ma_bn, so_bien_lai, ngay_vao, ngay_ra
    FROM inpatient_stays JOIN stored_visits USING (so_bien_lai)
)
SELECT stay.ma_bn, stay.so_bien_lai, stay.ngay_ra,
    later.so_bien_lai AS next_so_bien_lai,
    (later.ngay_vao::DATE - stay.ngay_ra::DATE)::INT AS days_to_next,
    coalesce(days_to_next <= 30, false) AS readmitted
FROM stays stay
LEFT JOIN stays later ON later.ma_bn = stay.ma_bn AND later.ngay_vao > stay.ngay_ra
QUALIFY row_number() OVER (
    PARTITION BY stay.ma_bn, stay.so_bien_lai ORDER BY later.ngay_vao, later.so_bien_lai) = 1
