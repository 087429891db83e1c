-- Weekly national stringency next to weekly new confirmed cases per country.
WITH s AS (
    SELECT country_name, CAST(date_trunc('week', date) AS DATE) AS week_start, AVG(stringency_index) AS avg_stringency
    FROM (SELECT DISTINCT * FROM policy_tracker WHERE region_name IS NULL)
    GROUP BY 1, 2
),
c AS (
    SELECT country_name, CAST(date_trunc('week', date) AS DATE) AS week_start,
           CAST(SUM(new_confirmed) AS BIGINT) AS new_confirmed
    FROM (SELECT DISTINCT * FROM covid_series WHERE subregion1_name IS NULL)
    GROUP BY 1, 2
)
SELECT COALESCE(s.country_name, c.country_name) AS country_name,
       COALESCE(s.week_start, c.week_start) AS week_start,
       avg_stringency, new_confirmed
FROM s FULL OUTER JOIN c ON s.country_name = c.country_name AND s.week_start = c.week_start
