-- Every staged trip under every staging test.
-- uses: stage_trips_strict
SELECT unnest([
           {test_name: 'not_null', column_name: 'lpep_pickup_datetime',
            failed: lpep_pickup_datetime IS NULL},
           ('not_null', 'lpep_dropoff_datetime', lpep_dropoff_datetime IS NULL),
           ('not_null', 'pulocationid', pulocationid IS NULL),
           ('not_null', 'dolocationid', dolocationid IS NULL),
           ('not_null', 'total_amount', total_amount IS NULL),
           ('accepted_values', 'ratecodeid', ratecodeid NOT IN (1, 2, 3, 4, 5, 6, 99)),
           ('accepted_values', 'vendorid', vendorid NOT IN (1, 2, 7)),
           ('dropoff_after_pickup', 'lpep_dropoff_datetime',
            lpep_dropoff_datetime < lpep_pickup_datetime)
       ], recursive := true), *
FROM stage_trips_strict
