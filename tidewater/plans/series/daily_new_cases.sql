-- Daily increments of each place's cumulative confirmed counter.
WITH d AS (
    SELECT location_key, date, MAX(cumulative_confirmed) AS cumulative_confirmed
    FROM covid_series
    WHERE cumulative_confirmed IS NOT NULL
    GROUP BY location_key, date
)
SELECT location_key, date, cumulative_confirmed,
       cumulative_confirmed - LAG(cumulative_confirmed) OVER w AS new_cases,
       CAST(date_diff('day', LAG(date) OVER w, date) AS INTEGER) AS days_since_previous
FROM d
WINDOW w AS (PARTITION BY location_key ORDER BY date)
