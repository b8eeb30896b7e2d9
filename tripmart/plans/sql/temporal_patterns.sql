-- uses: build_fact_trip
SELECT pickup_hour, isodow(pickup_datetime) > 5 AS is_weekend, count(*) AS total_trips,
       sum(passenger_count)::BIGINT AS total_passengers,
       round(avg(round(trip_duration_min * 100))) / 100 AS avg_duration_minutes,
       round(avg(round(fare_amount * 100))) / 100 AS avg_fare_amount
FROM build_fact_trip
GROUP BY ALL
