-- The 15 countries with the highest recovery rate on 2020-05-10 among those above 50,000 cases.
WITH c AS (
    SELECT country_name AS country,
           SUM(cumulative_recovered) AS recovered_cases,
           SUM(cumulative_confirmed) AS confirmed_cases
    FROM covid_series
    WHERE date = DATE '2020-05-10'
    GROUP BY country_name
    HAVING SUM(cumulative_confirmed) > 50000
)
SELECT country,
       CAST(recovered_cases AS BIGINT) AS recovered_cases,
       CAST(confirmed_cases AS BIGINT) AS confirmed_cases,
       CAST(recovered_cases * 100 AS DOUBLE) / NULLIF(confirmed_cases, 0) AS recovery_rate
FROM c
ORDER BY recovery_rate DESC NULLS LAST, country
LIMIT 15
