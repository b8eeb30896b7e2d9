SELECT DISTINCT * EXCLUDE (borough)
       REPLACE (trim(timezone, ' ') AS timezone, try_cast(weather_code AS INTEGER) AS weather_code)
FROM weather_hours
WHERE observation_time IS NOT NULL
