-- uses: build_fact_trip, clean_zones
SELECT origin.borough AS pickup_borough, destination.borough AS dropoff_borough,
       count(*) AS total_trips,
       sum(round(trip_distance * 100)) / 100 AS total_distance_miles,
       sum(round(total_amount * 100)) / 100 AS total_revenue
FROM build_fact_trip
JOIN clean_zones AS origin ON origin.location_id = pu_location_id
JOIN clean_zones AS destination ON destination.location_id = do_location_id
GROUP BY ALL
