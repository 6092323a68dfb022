-- uses: timed_lines
SELECT so_bien_lai, ngay_thu, paid_at,
    CASE
        WHEN ngay_thu IS NULL THEN 'missing'
        WHEN paid_at IS NULL THEN 'unreadable'
        WHEN ngay_thu LIKE '%-%' THEN 'iso'
        ELSE 'day_first'
    END AS form
FROM timed_lines
