-- One condition and temperature for each hour that the city's weather covers.
SELECT date_trunc('hour', observation_time) AS hour_start,
       CASE WHEN bool_or(snowfall > 0) THEN 'Snow'
            WHEN bool_or(precipitation > 0) THEN 'Rain/Precipitation'
            ELSE 'Clear/Dry' END AS weather_condition,
       max(temperature_2m) AS temperature_2m
FROM city_weather
GROUP BY hour_start
