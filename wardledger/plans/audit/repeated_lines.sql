-- uses: folded_lines
WITH sent AS (
    SELECT batch_date, thuc_thu, row(*COLUMNS(* EXCLUDE (
        batch_date, mien_giam, paid_at, admitted_at, discharged_at))) AS line
    FROM folded_lines
), repeats AS (
    SELECT min(batch_date) OVER copies AS first_batch, batch_date AS repeat_batch, line, thuc_thu
    FROM sent
    WINDOW copies AS (PARTITION BY line ORDER BY batch_date)
    QUALIFY row_number() OVER copies > 1
)
SELECT first_batch, repeat_batch, count(*) AS repeats, count(DISTINCT line) AS distinct_lines,
    coalesce(sum(thuc_thu), 0) AS repeated_amount
FROM repeats
GROUP BY ALL
