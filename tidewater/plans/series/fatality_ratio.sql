-- Italy's summed confirmed cases and deaths over June 2020 and their percentage ratio.
SELECT CAST(SUM(cumulative_confirmed) AS BIGINT) AS total_confirmed_cases,
       CAST(SUM(cumulative_deceased) AS BIGINT) AS total_deaths,
       CAST(SUM(cumulative_deceased) AS DOUBLE) / NULLIF(SUM(cumulative_confirmed), 0) * 100 AS case_fatality_ratio
FROM covid_series
WHERE country_name = 'Italy' AND date BETWEEN DATE '2020-06-01' AND DATE '2020-06-30'
