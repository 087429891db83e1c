-- Per place: reporting span, present and missing days, and repeated rows.
WITH r AS (
    SELECT location_key, MIN(date) AS first_date, MAX(date) AS last_date,
           COUNT(DISTINCT date) AS present_days, COUNT(*) AS n
    FROM covid_series
    GROUP BY location_key
),
d AS (
    SELECT location_key, COUNT(*) AS distinct_n
    FROM (SELECT DISTINCT * FROM covid_series)
    GROUP BY location_key
)
SELECT r.location_key, first_date, last_date,
       CAST(present_days AS BIGINT) AS present_days,
       CAST(date_diff('day', first_date, last_date) + 1 - present_days AS BIGINT) AS missing_days,
       CAST(n - distinct_n AS BIGINT) AS duplicate_rows
FROM r JOIN d ON r.location_key = d.location_key
