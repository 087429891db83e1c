-- First date a single Italy row reports more than 12,000 deaths.
SELECT MIN(date) AS date
FROM covid_series
WHERE country_name = 'Italy' AND cumulative_deceased > 12000
HAVING MIN(date) IS NOT NULL
