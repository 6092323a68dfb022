-- uses: inpatient_stays
WITH spans AS (
    SELECT ngay_vao::DATE AS came, ngay_ra::DATE AS went FROM inpatient_stays
), calendar AS (
    SELECT unnest(generate_series(min(came), max(went), INTERVAL 1 DAY))::DATE AS census_date
    FROM spans
)
SELECT census_date,
    count(*) FILTER (came = census_date) AS admissions,
    count(*) FILTER (went = census_date) AS discharges,
    count(*) FILTER (went > census_date) AS occupied
FROM calendar LEFT JOIN spans ON census_date BETWEEN came AND went
GROUP BY census_date
