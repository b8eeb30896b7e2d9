-- uses: typed_trips
SELECT source_month, count(*) AS raw_rows,
       count(*) FILTER (fate = 1) AS outside_window,
       count(*) FILTER (fate = 2) AS reversed_times,
       count(*) FILTER (fate = 3) AS distance_too_large,
       count(*) FILTER (fate > 3) AS clean_rows,
       count(*) FILTER (fate = 4) AS missing_time,
       count(*) FILTER (fate = 5) AS too_short,
       count(*) FILTER (fate = 6) AS too_long,
       count(*) FILTER (fate = 7) AS fact_rows
FROM (SELECT source_month,
             list_position([outside_window, dropoff_before_pickup, distance_too_large,
                            seconds IS NULL, seconds < 60, seconds > 86400, true], true) AS fate
      FROM typed_trips)
GROUP BY source_month
