SELECT *
FROM trip_redelivery AS delivered
WHERE NOT EXISTS (
    SELECT 1
    FROM green_trips AS held
    WHERE held.source_month = delivered.source_month
      AND held.vendorid IS NOT DISTINCT FROM delivered.vendorid
      AND held.lpep_pickup_datetime IS NOT DISTINCT FROM delivered.lpep_pickup_datetime
      AND held.lpep_dropoff_datetime IS NOT DISTINCT FROM delivered.lpep_dropoff_datetime
      AND held.pulocationid IS NOT DISTINCT FROM delivered.pulocationid
      AND held.dolocationid IS NOT DISTINCT FROM delivered.dolocationid
      AND held.trip_distance IS NOT DISTINCT FROM delivered.trip_distance
      AND held.fare_amount IS NOT DISTINCT FROM delivered.fare_amount
)
