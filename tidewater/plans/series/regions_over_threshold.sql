-- US subregions with more than 250 summed deaths on 2020-06-10.
SELECT CAST(COUNT(*) FILTER (WHERE death_count > 250) AS BIGINT) AS count_of_states
FROM (
    SELECT subregion1_name, SUM(cumulative_deceased) AS death_count
    FROM covid_series
    WHERE country_name = 'United States of America' AND date = DATE '2020-06-10' AND subregion1_name IS NOT NULL
    GROUP BY subregion1_name
)
