-- uses: typed_trips
SELECT pulocationid AS pu_location_id, dolocationid AS do_location_id,
       try_cast(strftime(lpep_pickup_datetime, '%Y%m%d%H') AS INTEGER) AS pickup_date_hour_key,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       hour(pickup_datetime) AS pickup_hour, hour(dropoff_datetime) AS dropoff_hour,
       passenger_count, trip_distance, trip_duration_min::DOUBLE AS trip_duration_min,
       fare_amount, total_amount
FROM typed_trips
WHERE NOT outside_window AND NOT distance_too_large AND seconds BETWEEN 60 AND 86400
