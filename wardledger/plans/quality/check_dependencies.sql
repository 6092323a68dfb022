-- uses: line_cells
WITH fields AS (
    SELECT column_name FROM (DESCRIBE billing_lines) WHERE column_name != 'batch_date'
), pairs AS (
    SELECT column_name AS dependent,
        unnest(['ma_bn', 'so_the', 'so_bien_lai', 'ma_dv', 'loai_vien_phi', 'ma_icd'])
            AS determinant
    FROM fields
), cells AS MATERIALIZED (
    FROM line_cells
), counted AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent, a.value AS key, count(*) AS n
    FROM cells a JOIN cells b USING (line)
    WHERE a.value IS NOT NULL AND a.column_name IN (SELECT determinant FROM pairs)
    GROUP BY a.column_name, b.column_name, a.value, b.value
), keyed AS (
    SELECT determinant, dependent, key, count(*) AS seen, sum(n) - max(n) AS strays
    FROM counted GROUP BY ALL
)
SELECT determinant, dependent,
    count(key) AS key_values,
    count(*) FILTER (seen > 1) AS violating_keys,
    coalesce(sum(strays), 0)::BIGINT AS rows_to_change,
    violating_keys = 0 AS holds
FROM pairs LEFT JOIN keyed USING (determinant, dependent)
WHERE determinant != dependent
GROUP BY determinant, dependent
