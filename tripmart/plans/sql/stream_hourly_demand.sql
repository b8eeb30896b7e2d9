SELECT date_trunc('hour', lpep_pickup_datetime) AS hour_start, pulocationid,
       count(*) AS total_trips, sum(passenger_count)::BIGINT AS total_passengers,
       sum(round(total_amount::VARCHAR::DECIMAL(38, 20), 2))::DOUBLE AS total_revenue
FROM green_trips
WHERE lpep_pickup_datetime IS NOT NULL
GROUP BY ALL
