-- Tracker rows with the counts of days on which the territory of the same code took back cases or deaths.
WITH c AS (
    SELECT country_territory_code AS code, date, confirmed_cases, deaths
    FROM case_distribution
    WHERE (daily_confirmed_cases < 0 OR daily_deaths < 0) AND country_territory_code IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY country_territory_code, date ORDER BY confirmed_cases DESC NULLS LAST, deaths DESC NULLS LAST
    ) = 1
)
SELECT t.country_name, t.alpha_3_code, t.date, t.population, t.country_area, t.stringency_index,
       CASE WHEN c.code IS NOT NULL THEN c.confirmed_cases ELSE t.confirmed_cases END AS confirmed_cases,
       CASE WHEN c.code IS NOT NULL THEN c.deaths ELSE t.deaths END AS deaths,
       t.mobility
FROM covid_tracker t
LEFT JOIN c ON t.alpha_3_code = c.code AND t.date = c.date
