WITH pieces AS (
    SELECT diagnosis_id, visit_id, nullif(upper(trim(ma_icd, ' ')), '') AS main_code,
        upper(trim(unnest(codes), ' ')) AS secondary_code,
        generate_subscripts(codes, 1) AS place
    FROM (SELECT *, regexp_split_to_array(ma_icd_kem_theo, '[;,]') AS codes FROM stored_diagnosis)
)
SELECT diagnosis_id, secondary_code,
    (row_number() OVER (PARTITION BY diagnosis_id ORDER BY min(place)))::INT AS position,
    visit_id, main_code
FROM pieces
WHERE secondary_code != ''
GROUP BY diagnosis_id, secondary_code, visit_id, main_code
