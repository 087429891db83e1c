-- US daily summed confirmed cases, previous present date's sum and fractional increase.
WITH d AS (
    SELECT date, SUM(cumulative_confirmed) AS on_day
    FROM covid_series
    WHERE country_name = 'United States of America' AND date BETWEEN DATE '2020-03-22' AND DATE '2020-04-20'
    GROUP BY date
),
p AS (SELECT date, on_day, LAG(on_day) OVER (ORDER BY date) AS prev FROM d)
SELECT date AS "Date",
       CAST(on_day AS BIGINT) AS Confirmed_Cases_On_Day,
       CAST(prev AS BIGINT) AS Confirmed_Cases_Previous_Day,
       CAST(on_day - prev AS DOUBLE) / NULLIF(prev, 0) AS Percentage_Increase_In_Cases
FROM p
ORDER BY date
