-- France's compound daily growth of summed confirmed cases from 2020-01-24 to 2020-06-10.
WITH s AS (
    SELECT SUM(cumulative_confirmed) FILTER (WHERE date = DATE '2020-01-24') AS first_day_cases,
           SUM(cumulative_confirmed) FILTER (WHERE date = DATE '2020-06-10') AS last_day_cases
    FROM covid_series
    WHERE country_name = 'France' AND date IN (DATE '2020-01-24', DATE '2020-06-10')
)
SELECT CAST(first_day_cases AS BIGINT) AS first_day_cases,
       CAST(last_day_cases AS BIGINT) AS last_day_cases,
       CAST(date_diff('day', DATE '2020-01-24', DATE '2020-06-10') AS INTEGER) AS days_diff,
       POWER(CAST(last_day_cases AS DOUBLE) / NULLIF(first_day_cases, 0),
             1.0 / date_diff('day', DATE '2020-01-24', DATE '2020-06-10')) - 1 AS cdgr
FROM s
