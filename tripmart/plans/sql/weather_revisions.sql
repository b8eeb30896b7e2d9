-- uses: keyed_hours
SELECT observation_time::DATE AS observation_date, count(*) AS hours,
       count(*) FILTER (deliveries > 1) AS repeated_hours,
       count(*) FILTER (variants > 1) AS revised_hours,
       max(temperature_change) AS max_temperature_change
FROM (SELECT observation_time, count(*) AS deliveries,
             count(DISTINCT (temperature_2m, precipitation, rain, snowfall, weather_code,
                             wind_speed_10m)) AS variants,
             max(temperature_2m) - min(temperature_2m) AS temperature_change
      FROM keyed_hours
      GROUP BY latitude, longitude, observation_time)
GROUP BY observation_date
