-- US subregions with more than 2,500 summed confirmed cases on 2020-06-10.
SELECT subregion1_name AS state, CAST(SUM(cumulative_confirmed) AS BIGINT) AS total_confirmed_cases
FROM covid_series
WHERE country_name = 'United States of America' AND date = DATE '2020-06-10' AND subregion1_name IS NOT NULL
GROUP BY subregion1_name
HAVING SUM(cumulative_confirmed) > 2500
ORDER BY total_confirmed_cases DESC, state
