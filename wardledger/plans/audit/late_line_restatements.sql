-- uses: timed_lines
WITH months AS (
    SELECT date_trunc('month', paid_at)::DATE AS paid_month, batch_date,
        count(*) AS lines, coalesce(sum(thuc_thu), 0) AS collected
    FROM timed_lines
    WHERE paid_at IS NOT NULL
    GROUP BY ALL
)
SELECT paid_month, batch_date, date_diff('month', paid_month, batch_date)::INT AS months_after,
    lines, collected,
    sum(collected) OVER (PARTITION BY paid_month ORDER BY batch_date) AS collected_to_date
FROM months
