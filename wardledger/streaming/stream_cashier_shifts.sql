-- uses: folded_lines
WITH payments AS (
    SELECT nguoi_thu AS cashier, paid_at, thuc_thu,
        paid_at > lag(paid_at) OVER (PARTITION BY nguoi_thu ORDER BY paid_at) + INTERVAL 2 HOUR
            AS after_break
    FROM folded_lines
    WHERE nguoi_thu IS NOT NULL AND paid_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY cashier ORDER BY paid_at) AS shift
    FROM payments
)
SELECT cashier, min(paid_at) AS first_paid, max(paid_at) AS last_paid,
    count(*) AS lines, coalesce(sum(thuc_thu), 0) AS collected
FROM numbered
GROUP BY cashier, shift
