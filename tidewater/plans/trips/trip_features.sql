-- Every trip with great-circle distance in metres, weekday (Sunday 1) and hour of pickup.
SELECT pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       2 * 6371008.8 * asin(CASE WHEN h > 1.0 THEN 1.0 ELSE h END) AS euclidean,
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS dayOfWeek,
       CAST(hour(pickup_datetime) AS INTEGER) AS hourOfDay
FROM (
    SELECT *,
           sqrt(pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2)
                + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                  * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2)) AS h
    FROM taxi_trips
)
