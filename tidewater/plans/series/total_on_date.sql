-- Worldwide sum of cumulative confirmed cases on 2020-06-10.
SELECT CAST(SUM(cumulative_confirmed) AS BIGINT) AS total_cases_worldwide
FROM covid_series
WHERE date = DATE '2020-06-10'
