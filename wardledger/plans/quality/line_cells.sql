-- uses: folded_lines
-- One row per line and export field, with the value as folded text.
SELECT * FROM (
    SELECT row_number() OVER () AS line, batch_date,
        COLUMNS(* EXCLUDE (batch_date, paid_at, admitted_at, discharged_at, waived))::VARCHAR
    FROM folded_lines
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line, batch_date))))
