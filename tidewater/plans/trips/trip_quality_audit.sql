-- Raw trips with each kind of defect.
SELECT CAST(COUNT(*) AS BIGINT) AS "rows",
       CAST(COUNT(*) FILTER (WHERE (pickup_longitude = 0 AND pickup_latitude = 0)
                                OR (dropoff_longitude = 0 AND dropoff_latitude = 0)) AS BIGINT) AS zero_point,
       CAST(COUNT(*) FILTER (WHERE pickup_longitude IS NULL OR pickup_latitude IS NULL
                                OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL) AS BIGINT) AS null_point,
       CAST(COUNT(*) FILTER (WHERE fare_amount <= 0) AS BIGINT) AS bad_fare,
       CAST(COUNT(*) FILTER (WHERE passenger_count < 1 OR passenger_count > 9) AS BIGINT) AS bad_passengers,
       CAST(COUNT(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS BIGINT) AS time_reversed,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM taxi_trips)) AS BIGINT) AS repeated
FROM taxi_trips
