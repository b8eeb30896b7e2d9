-- uses: build_fact_trip, city_hours
SELECT weather_condition, isodow(hour_start) > 5 AS is_weekend, hour(hour_start) AS pickup_hour,
       count(DISTINCT hour_start) AS hours_observed, count(pickup_datetime) AS total_trips,
       total_trips / hours_observed AS trips_per_hour
FROM city_hours
LEFT JOIN build_fact_trip ON date_trunc('hour', pickup_datetime) = hour_start
WHERE hour_start >= '2026-03-01' AND hour_start < '2026-06-01'
GROUP BY 1, 2, 3
