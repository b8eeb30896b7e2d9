-- uses: fenced_trips
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid, trip_distance,
       lower_fence, upper_fence
FROM fenced_trips
WHERE trip_distance < lower_fence OR trip_distance > upper_fence
