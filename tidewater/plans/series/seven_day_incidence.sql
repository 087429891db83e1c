-- New cases of seven calendar days per 100,000 inhabitants, per country and day.
WITH days AS (
    SELECT DISTINCT location_key, country_name, date, new_confirmed
    FROM covid_series
    WHERE location_key = country_code
),
populations AS (SELECT country_name, MAX(population) AS population FROM covid_tracker GROUP BY country_name)
SELECT location_key, d.country_name, date,
       CAST(COALESCE(SUM(new_confirmed) OVER (
           PARTITION BY location_key ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
       ), 0) AS BIGINT) AS cases_7d,
       population,
       cases_7d * 100000 / NULLIF(population, 0) AS incidence
FROM days d
LEFT JOIN populations p ON d.country_name = p.country_name
