-- uses: line_cells
SELECT column_name,
    if(column_name = 'ma_dv', 50, 255) AS max_allowed,
    max(length(value)) AS longest,
    count(*) FILTER (length(value) > if(column_name = 'ma_dv', 50, 255)) AS too_long
FROM (DESCRIBE billing_lines) LEFT JOIN line_cells USING (column_name)
WHERE column_type = 'VARCHAR'
GROUP BY column_name
