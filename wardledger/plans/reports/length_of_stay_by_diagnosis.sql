-- uses: inpatient_stays
WITH coded AS (
    SELECT DISTINCT so_bien_lai, length_days, lower(rtrim(ma_icd, ' ')) AS ma_icd
    FROM inpatient_stays
    JOIN stored_visits USING (so_bien_lai)
    JOIN stored_diagnosis USING (visit_id)
)
SELECT ma_icd, count(*) AS stays, avg(length_days) AS mean_days,
    median(length_days) AS median_days, max(length_days) AS max_days
FROM coded
WHERE ma_icd != ''
GROUP BY ma_icd
