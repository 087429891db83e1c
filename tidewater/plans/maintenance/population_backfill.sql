-- Tracker rows with a missing population taken from the territory of the same code.
WITH known AS (
    SELECT country_territory_code AS code, pop_data_2019 AS filled
    FROM case_distribution
    WHERE pop_data_2019 IS NOT NULL AND country_territory_code IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY country_territory_code ORDER BY date DESC, pop_data_2019 DESC) = 1
)
SELECT t.* REPLACE (COALESCE(t.population, k.filled) AS population)
FROM covid_tracker t
LEFT JOIN known k ON t.alpha_3_code = k.code
