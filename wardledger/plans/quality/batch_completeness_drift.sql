-- uses: line_cells
SELECT batch_date, column_name,
    count(*) AS total_rows,
    count(value) AS non_null,
    non_null / total_rows AS filled_share,
    lag(filled_share) OVER (PARTITION BY column_name ORDER BY batch_date) AS previous_share
FROM line_cells
GROUP BY batch_date, column_name
