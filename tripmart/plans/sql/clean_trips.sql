-- uses: typed_trips
SELECT * EXCLUDE (source_month, seconds, outside_window, dropoff_before_pickup, distance_too_large)
FROM typed_trips
WHERE NOT (outside_window OR dropoff_before_pickup OR distance_too_large)
