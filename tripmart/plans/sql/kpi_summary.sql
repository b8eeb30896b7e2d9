-- uses: build_fact_trip
SELECT count(*) AS total_trips, sum(passenger_count)::BIGINT AS total_passengers,
       sum(round(total_amount * 100)) / 100 AS total_revenue_usd,
       round(avg(round(fare_amount * 100))) / 100 AS avg_fare_usd,
       round(avg(round(trip_distance * 100))) / 100 AS avg_distance_miles,
       round(avg(round(trip_duration_min * 100))) / 100 AS avg_duration_minutes,
       round(sum(round(total_amount * 100)) * 100 / nullif(sum(round(trip_distance * 100)), 0))
           / 100 AS revenue_per_mile
FROM build_fact_trip
