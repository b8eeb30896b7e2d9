-- uses: fenced_trips
SELECT cap_name, count(*) FILTER (above) AS trips_removed,
       count(*) FILTER (above IS NOT TRUE) AS trips_kept,
       round(avg(round(trip_distance * 100)) FILTER (above IS NOT TRUE)) / 100
           AS avg_distance_miles,
       round(avg((trip_duration_min * 100)::DOUBLE) FILTER (above IS NOT TRUE)) / 100
           AS avg_duration_minutes,
       sum(round(total_amount * 100)) FILTER (above IS NOT TRUE) / 100 AS total_revenue
FROM (SELECT *, unnest(['none', 'miles_100', 'miles_35', 'upper_fence', 'minutes_180']) AS cap_name,
             unnest([false, trip_distance > 100, trip_distance > 35, trip_distance > upper_fence,
                     trip_duration_min > 180]) AS above
      FROM fenced_trips)
GROUP BY ALL
