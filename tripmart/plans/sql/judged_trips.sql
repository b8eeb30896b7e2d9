-- Raw trips with the reasons for which cleaning excludes them.
SELECT *,
       coalesce(lpep_pickup_datetime < (min(source_month) OVER () || '-01')::DATE
                OR lpep_pickup_datetime
                   >= (max(source_month) OVER () || '-01')::DATE + INTERVAL 1 MONTH,
                false) AS outside_window,
       coalesce(lpep_dropoff_datetime < lpep_pickup_datetime, false) AS dropoff_before_pickup,
       coalesce(trip_distance > 100000, false) AS distance_too_large
FROM green_trips
