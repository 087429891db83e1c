-- US dates whose summed confirmed cases grew by more than 15 percent over the previous present date.
WITH d AS (
    SELECT date, SUM(cumulative_confirmed) AS on_day
    FROM covid_series
    WHERE country_name = 'United States of America' AND date BETWEEN DATE '2020-03-22' AND DATE '2020-04-20'
    GROUP BY date
),
p AS (SELECT date, on_day, LAG(on_day) OVER (ORDER BY date) AS prev FROM d),
g AS (
    SELECT date, on_day, prev, CAST((on_day - prev) * 100 AS DOUBLE) / NULLIF(prev, 0) AS pct FROM p
)
SELECT date AS "Date",
       CAST(on_day AS BIGINT) AS Confirmed_Cases_On_Day,
       CAST(prev AS BIGINT) AS Confirmed_Cases_Previous_Day,
       pct AS Percentage_Increase_In_Cases
FROM g
WHERE pct > 15
ORDER BY date
