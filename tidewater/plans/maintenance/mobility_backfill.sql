-- Tracker rows with the mobility struct set from the daily country averages where name and date match.
WITH a AS (
    SELECT country_region, date,
           AVG(retail_and_recreation_percent_change_from_baseline) AS avg_retail,
           AVG(grocery_and_pharmacy_percent_change_from_baseline) AS avg_grocery,
           AVG(parks_percent_change_from_baseline) AS avg_parks,
           AVG(transit_stations_percent_change_from_baseline) AS avg_transit,
           AVG(workplaces_percent_change_from_baseline) AS avg_workplace,
           AVG(residential_percent_change_from_baseline) AS avg_residential
    FROM mobility_reports
    GROUP BY country_region, date
)
SELECT t.country_name, t.alpha_3_code, t.date, t.population, t.country_area, t.stringency_index,
       t.confirmed_cases, t.deaths,
       CASE WHEN a.country_region IS NOT NULL
            THEN struct_pack(avg_retail := a.avg_retail, avg_grocery := a.avg_grocery, avg_parks := a.avg_parks,
                             avg_transit := a.avg_transit, avg_workplace := a.avg_workplace,
                             avg_residential := a.avg_residential)
            ELSE t.mobility END AS mobility
FROM covid_tracker t
LEFT JOIN a ON t.country_name = a.country_region AND t.date = a.date
