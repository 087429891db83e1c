-- Trips, mean fare and mean duration between areas of 1/64 degree, over distinct trips inside the region.
SELECT floor(pickup_longitude * 64) / 64 AS pickup_lon,
       floor(pickup_latitude * 64) / 64 AS pickup_lat,
       floor(dropoff_longitude * 64) / 64 AS dropoff_lon,
       floor(dropoff_latitude * 64) / 64 AS dropoff_lat,
       COUNT(*) AS trips,
       AVG(fare_amount) AS avg_fare,
       AVG(date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60000000.0)
           FILTER (WHERE dropoff_datetime > pickup_datetime) AS avg_minutes
FROM (SELECT DISTINCT * FROM taxi_trips)
WHERE pickup_longitude > -75 AND pickup_longitude < -73 AND pickup_latitude > 40 AND pickup_latitude < 42
  AND dropoff_longitude > -75 AND dropoff_longitude < -73 AND dropoff_latitude > 40 AND dropoff_latitude < 42
GROUP BY ALL
