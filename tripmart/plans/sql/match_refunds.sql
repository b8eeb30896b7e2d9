SELECT vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid,
       trip_distance, abs(fare_amount) AS fare_size,
       count(*) FILTER (fare_amount < 0) AS refunds, count(*) FILTER (fare_amount > 0) AS charges,
       least(refunds, charges) AS matched, greatest(refunds - charges, 0) AS unmatched_refunds
FROM green_trips
GROUP BY 1, 2, 3, 4, 5, 6, 7
HAVING refunds > 0
