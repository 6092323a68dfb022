-- uses: line_cells
WITH counted AS (
    SELECT column_name, value, count(*) AS n,
        if(column_type = 'VARCHAR', NULL, value)::DOUBLE AS number
    FROM line_cells JOIN (DESCRIBE billing_lines) USING (column_name)
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS blank_rows,
    count(value) AS distinct_values,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows,
    min(number) AS min_value,
    max(number) AS max_value
FROM (DESCRIBE billing_lines) LEFT JOIN counted USING (column_name)
WHERE column_name != 'batch_date'
GROUP BY column_name
