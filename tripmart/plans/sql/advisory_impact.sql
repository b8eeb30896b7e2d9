-- uses: advised_rides
SELECT borough, advisory_type, count(*) AS total_trips,
       round(avg(round(trip_duration_min * 100))) / 100 AS avg_duration_minutes,
       round(avg(round(total_amount * 100))) / 100 AS avg_total_fare
FROM advised_rides
GROUP BY ALL
