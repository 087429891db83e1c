-- Tracker country names once per row lacking population and once per row lacking area.
SELECT country_name FROM covid_tracker WHERE population IS NULL
UNION ALL
SELECT country_name FROM covid_tracker WHERE country_area IS NULL
