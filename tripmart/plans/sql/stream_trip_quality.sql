-- uses: judged_trips
SELECT source_month, vendorid, count(*) AS total_rows,
       count(*) FILTER (out_of_season) AS outside_window,
       count(*) FILTER (dropoff_before_pickup) AS reversed_times,
       count(*) FILTER (too_far) AS distance_too_large,
       count(*) FILTER (rejected) AS rejected_rows,
       count(*) FILTER (NOT rejected) AS accepted_rows,
       count(*) FILTER (NOT rejected AND (
           lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL
           OR pulocationid IS NULL OR dolocationid IS NULL OR total_amount IS NULL
       )) AS incomplete_rows
FROM (SELECT *, distance_too_large AS too_far,
             (lpep_pickup_datetime < '2026-03-01' OR lpep_pickup_datetime >= '2026-06-01') IS TRUE
                 AS out_of_season,
             out_of_season OR dropoff_before_pickup OR too_far AS rejected
      FROM judged_trips)
GROUP BY source_month, vendorid
