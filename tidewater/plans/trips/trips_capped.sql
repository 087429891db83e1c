-- Long, cheap, crowded trips with fare plus tolls (all of them while fewer than a million qualify).
SELECT pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       dropoff_datetime, passenger_count, fare_amount + tolls_amount AS fare_amount_873
FROM taxi_trips
WHERE trip_distance > 4 AND fare_amount < 3 AND passenger_count > 4
