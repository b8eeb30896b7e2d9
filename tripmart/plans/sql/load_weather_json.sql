WITH parsed AS (
    SELECT response_id,
           unnest(from_json(try_cast(body AS JSON), '{
               "latitude": "DOUBLE", "longitude": "DOUBLE", "timezone": "VARCHAR",
               "elevation": "DOUBLE",
               "hourly": {"time": ["VARCHAR"], "temperature_2m": ["JSON"],
                          "precipitation": ["JSON"], "rain": ["JSON"], "snowfall": ["JSON"],
                          "weather_code": ["JSON"], "wind_speed_10m": ["JSON"]}}'),
               recursive := true)
    FROM weather_responses
), hours AS (
    SELECT *, generate_subscripts("time", 1) AS hour_no
    FROM parsed
    WHERE list_bool_and([
        (len(measure) >= len("time")) IS TRUE
        AND len([x FOR x IN measure
                 IF json_type(x) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')]) = 0
        FOR measure
        IN [temperature_2m, precipitation, rain, snowfall, weather_code, wind_speed_10m]])
)
SELECT response_id, hour_no, try_strptime("time"[hour_no], '%Y-%m-%dT%H:%M') AS observation_time,
       temperature_2m[hour_no]::DOUBLE AS temperature_2m,
       precipitation[hour_no]::DOUBLE AS precipitation,
       rain[hour_no]::DOUBLE AS rain,
       snowfall[hour_no]::DOUBLE AS snowfall,
       weather_code[hour_no]::BIGINT AS weather_code,
       wind_speed_10m[hour_no]::DOUBLE AS wind_speed_10m,
       latitude, longitude, timezone, elevation
FROM hours
