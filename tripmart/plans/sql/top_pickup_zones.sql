-- uses: build_fact_trip, clean_zones
SELECT borough AS pickup_borough, "zone" AS pickup_zone, count(*) AS total_trips,
       round(avg(round(trip_distance * 100))) / 100 AS avg_trip_distance_miles,
       sum(round(total_amount * 100)) / 100 AS total_revenue
FROM build_fact_trip
JOIN clean_zones ON location_id = pu_location_id
GROUP BY ALL
