-- uses: merge_trip_redelivery
WITH trips AS (
    SELECT *, true AS was_held FROM green_trips
    UNION ALL BY NAME SELECT *, false AS was_held FROM merge_trip_redelivery
), placed AS (
    SELECT *, strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month,
           round(total_amount::VARCHAR::DECIMAL(38, 20), 2) AS amount,
           was_held AND pickup_month BETWEEN min(source_month) FILTER (was_held) OVER ()
                                         AND max(source_month) FILTER (was_held) OVER () AS was_fact
    FROM trips
    QUALIFY pickup_month BETWEEN min(source_month) OVER () AND max(source_month) OVER ()
)
SELECT lpep_pickup_datetime::DATE AS pickup_date,
       count(*) FILTER (was_fact) AS trips_before, count(*) AS trips_after,
       coalesce(sum(amount) FILTER (was_fact), 0)::DOUBLE AS revenue_before,
       coalesce(sum(amount), 0)::DOUBLE AS revenue_after
FROM placed
WHERE (trip_distance > 100000) IS NOT TRUE
  AND date_diff('second', date_trunc('second', lpep_pickup_datetime),
                date_trunc('second', lpep_dropoff_datetime)) BETWEEN 60 AND 86400
GROUP BY ALL
