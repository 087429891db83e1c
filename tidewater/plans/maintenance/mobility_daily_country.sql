-- Mean of the six mobility measures per country name and date.
SELECT country_region, date,
       AVG(retail_and_recreation_percent_change_from_baseline) AS avg_retail,
       AVG(grocery_and_pharmacy_percent_change_from_baseline) AS avg_grocery,
       AVG(parks_percent_change_from_baseline) AS avg_parks,
       AVG(transit_stations_percent_change_from_baseline) AS avg_transit,
       AVG(workplaces_percent_change_from_baseline) AS avg_workplace,
       AVG(residential_percent_change_from_baseline) AS avg_residential
FROM mobility_reports
GROUP BY country_region, date
