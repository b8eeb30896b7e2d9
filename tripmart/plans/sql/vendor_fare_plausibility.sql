SELECT vendorid, payment_type, count(*) AS trips, max(fare_amount) AS max_fare,
       quantile_disc(fare_amount, 0.5) AS median_fare,
       sum(fare_amount) / sum(trip_distance) AS fare_per_mile,
       nullif(corr(fare_amount, trip_distance), 'nan') AS fare_distance_correlation,
       avg((tip_amount = 0)::INTEGER) AS zero_tip_share
FROM green_trips
WHERE fare_amount > 0 AND trip_distance > 0 AND trip_distance <= 100
GROUP BY ALL
