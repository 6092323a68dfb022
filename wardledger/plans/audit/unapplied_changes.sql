-- uses: line_cells, folded_patients, folded_services
WITH stored (table_name, key_column, key_value, column_name, stored_value) AS (
    SELECT 'Patients', 'ma_bn', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM folded_patients)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ma_bn))))
    UNION ALL
    SELECT 'Services', 'ma_dv', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM folded_services)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ma_dv))))
), cells AS MATERIALIZED (
    FROM line_cells
)
SELECT table_name, key_value, stored.column_name, stored_value, sent.value AS new_value,
    count(*) AS lines, min(sent.batch_date) AS first_batch, max(sent.batch_date) AS last_batch
FROM stored
JOIN cells keyed ON keyed.column_name = key_column AND keyed.value = key_value
JOIN cells sent ON sent.line = keyed.line AND sent.column_name = stored.column_name
WHERE sent.value IS DISTINCT FROM stored_value
GROUP BY ALL
