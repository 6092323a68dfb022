-- uses: stored_charges
WITH bills AS (
    SELECT ma_bn, so_bien_lai, ngay_thu, coalesce(sum(thuc_thu), 0) AS collected
    FROM (SELECT DISTINCT ma_bn, so_bien_lai FROM stored_visits)
    JOIN stored_receipts USING (so_bien_lai)
    LEFT JOIN stored_charges USING (ma_bn, so_bien_lai)
    GROUP BY ALL
)
SELECT ma_bn, so_bien_lai, ngay_thu,
    row_number() OVER history AS receipt_no,
    (ngay_thu::DATE - lag(ngay_thu::DATE) OVER history)::INT AS days_since_previous,
    collected,
    sum(collected) OVER history AS collected_to_date
FROM bills
WINDOW history AS (PARTITION BY ma_bn ORDER BY ngay_thu, so_bien_lai)
