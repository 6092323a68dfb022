WITH RECURSIVE records AS (
    SELECT DISTINCT ma_bn, nam_sinh,
        nullif(lower(trim(so_the, ' ')), '') AS card,
        nullif(regexp_replace(dien_thoai, '[^0-9]', '', 'g'), '') AS digits
    FROM (FROM stored_patients UNION ALL BY NAME FROM billing_lines)
    WHERE ma_bn IS NOT NULL
), links AS (
    SELECT a.ma_bn, b.ma_bn AS other FROM records a JOIN records b USING (card)
    UNION
    SELECT a.ma_bn, b.ma_bn FROM records a JOIN records b USING (digits, nam_sinh)
), reached AS (
    SELECT ma_bn, ma_bn AS other FROM records
    UNION
    SELECT reached.ma_bn, links.other FROM reached JOIN links ON links.ma_bn = reached.other
)
SELECT ma_bn, min(other) AS person_id, count(*) AS person_size FROM reached GROUP BY ma_bn
