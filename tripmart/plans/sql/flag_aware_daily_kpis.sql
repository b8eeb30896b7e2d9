-- uses: flag_trip_anomalies
SELECT lpep_pickup_datetime::DATE AS pickup_date, count(*) AS total_trips,
       count(*) FILTER (flag_negative_fare) AS refund_trips,
       sum(round(total_amount * 100)) FILTER (flag_negative_fare) / 100 AS refund_amount,
       sum(round(total_amount * 100)) FILTER (NOT flag_negative_fare) / 100 AS gross_revenue,
       round(avg(round(tip_amount * 100)) FILTER (NOT flag_negative_tip)) / 100 AS avg_tip,
       round(avg(passenger_count::DOUBLE * 100)
             FILTER (NOT flag_zero_passengers AND NOT flag_vendor6_incomplete)) / 100
           AS avg_passengers,
       round(avg(round(trip_distance * 100)) FILTER (NOT flag_no_real_dropoff)) / 100
           AS avg_distance_miles,
       round(avg((trip_duration_min * 100)::DOUBLE)
             FILTER (NOT flag_zero_duration_nonzero_distance)) / 100 AS avg_duration_minutes
FROM flag_trip_anomalies
GROUP BY pickup_date
