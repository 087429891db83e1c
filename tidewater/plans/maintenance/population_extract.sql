-- Territory codes with their 2019 population, one row per source row.
SELECT country_territory_code, pop_data_2019 FROM case_distribution
