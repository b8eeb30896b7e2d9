-- All raw trips in their clean types, with their length in whole seconds.
-- uses: judged_trips
SELECT source_month, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
       pulocationid, dolocationid, outside_window, dropoff_before_pickup, distance_too_large,
       try_cast(COLUMNS('^(vendorid|ratecodeid|passenger_count|payment_type|trip_type)$')
                AS INTEGER) AS '\1',
       round(COLUMNS('^(trip_distance|extra|mta_tax|.*_amount|.*_fee|.*_surcharge)$')
             ::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS '\1',
       date_diff('second', date_trunc('second', lpep_pickup_datetime),
                 date_trunc('second', lpep_dropoff_datetime)) AS seconds,
       try_cast(round(seconds / 60, 2) AS DECIMAL(10, 2)) AS trip_duration_min
FROM judged_trips
