-- uses: typed_trips
SELECT * EXCLUDE (source_month, seconds, outside_window, dropoff_before_pickup, distance_too_large)
FROM typed_trips
WHERE lpep_pickup_datetime >= '2026-03-01' AND lpep_pickup_datetime < '2026-06-01'
  AND lpep_dropoff_datetime >= lpep_pickup_datetime
  AND trip_distance IS NOT NULL AND NOT distance_too_large
