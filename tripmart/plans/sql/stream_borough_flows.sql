-- uses: typed_trips, clean_zones
SELECT origin.borough AS pickup_borough, destination.borough AS dropoff_borough,
       count(*) AS total_trips,
       sum(round(trip_distance * 100)) / 100 AS total_distance_miles,
       sum(round(total_amount * 100)) / 100 AS total_revenue
FROM typed_trips
JOIN clean_zones AS origin ON origin.location_id = pulocationid
JOIN clean_zones AS destination ON destination.location_id = dolocationid
WHERE lpep_pickup_datetime >= '2026-03-01' AND lpep_pickup_datetime < '2026-06-01'
  AND NOT distance_too_large AND seconds BETWEEN 60 AND 86400
GROUP BY ALL
