-- Places and dates where a cumulative counter went down.
WITH long AS (
    SELECT location_key, date, 'confirmed' AS measure, cumulative_confirmed AS value FROM covid_series
    UNION ALL
    SELECT location_key, date, 'deceased', cumulative_deceased FROM covid_series
    UNION ALL
    SELECT location_key, date, 'recovered', cumulative_recovered FROM covid_series
),
d AS (
    SELECT location_key, measure, date, MAX(value) AS value
    FROM long
    WHERE value IS NOT NULL
    GROUP BY location_key, measure, date
),
p AS (
    SELECT location_key, date, measure,
           LAG(date) OVER w AS previous_date,
           LAG(value) OVER w AS previous_value,
           value
    FROM d
    WINDOW w AS (PARTITION BY location_key, measure ORDER BY date)
)
SELECT location_key, date, measure, previous_date, previous_value, value
FROM p
WHERE value < previous_value
