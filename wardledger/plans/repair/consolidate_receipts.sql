-- uses: folded_lines
WITH votes AS (
    SELECT so_bien_lai, paid_at, nguoi_thu, admitted_at, discharged_at,
        count(paid_at) OVER (PARTITION BY so_bien_lai, paid_at) AS for_payment,
        count(nguoi_thu) OVER (PARTITION BY so_bien_lai, nguoi_thu) AS for_cashier,
        count(admitted_at) OVER (PARTITION BY so_bien_lai, admitted_at) AS for_admission,
        count(discharged_at) OVER (PARTITION BY so_bien_lai, discharged_at) AS for_discharge
    FROM folded_lines
    WHERE so_bien_lai IS NOT NULL
)
SELECT so_bien_lai,
    count(DISTINCT row(paid_at, nguoi_thu, admitted_at, discharged_at)) AS versions,
    first(paid_at ORDER BY for_payment DESC, paid_at) AS ngay_thu,
    first(nguoi_thu ORDER BY for_cashier DESC, nguoi_thu) AS nguoi_thu,
    first(admitted_at ORDER BY for_admission DESC, admitted_at) AS ngay_vao,
    first(discharged_at ORDER BY for_discharge DESC, discharged_at) AS ngay_ra
FROM votes
GROUP BY so_bien_lai
HAVING versions > 1
