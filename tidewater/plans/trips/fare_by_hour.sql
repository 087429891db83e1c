-- Trips, mean fare and mean distance by pickup weekday (Sunday 1) and hour.
SELECT CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS dayOfWeek,
       CAST(hour(pickup_datetime) AS INTEGER) AS hourOfDay,
       CAST(COUNT(*) AS BIGINT) AS trips,
       AVG(fare_amount) AS avg_fare,
       AVG(trip_distance) AS avg_distance
FROM taxi_trips
WHERE fare_amount > 0 AND pickup_datetime IS NOT NULL
GROUP BY 1, 2
