-- uses: city_hours
SELECT hour_start, weather_condition, temperature_2m, total_trips
FROM (SELECT date_trunc('hour', lpep_pickup_datetime) AS hour_start, count(*) AS total_trips
      FROM green_trips
      WHERE lpep_pickup_datetime IS NOT NULL
      GROUP BY hour_start)
LEFT JOIN city_hours USING (hour_start)
