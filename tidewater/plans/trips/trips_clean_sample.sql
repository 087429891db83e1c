-- All clean trips: the whole sample of a table of at most 999,999 trips.
SELECT pickup_datetime,
       pickup_longitude AS pickuplon, pickup_latitude AS pickuplat,
       dropoff_longitude AS dropofflon, dropoff_latitude AS dropofflat,
       passenger_count AS passengers,
       fare_amount + tolls_amount AS fare_amount_873
FROM taxi_trips
WHERE trip_distance > 1 AND fare_amount >= 2 AND passenger_count > 1
  AND pickup_longitude > -75 AND pickup_longitude < -73 AND pickup_latitude > 40 AND pickup_latitude < 42
  AND dropoff_longitude > -75 AND dropoff_longitude < -73 AND dropoff_latitude > 40 AND dropoff_latitude < 42
