-- uses: stored_charges
WITH closed AS (
    SELECT nguoi_thu_id, ngay_thu::DATE AS paid_on, staff_name,
        count(DISTINCT so_bien_lai) AS receipts, coalesce(sum(thuc_thu), 0) AS collected
    FROM stored_receipts
    LEFT JOIN stored_charges USING (so_bien_lai)
    LEFT JOIN stored_staffs ON staff_id = nguoi_thu_id
    GROUP BY ALL
)
SELECT *, sum(collected) OVER (
    PARTITION BY nguoi_thu_id, date_trunc('month', paid_on) ORDER BY paid_on) AS month_to_date
FROM closed
