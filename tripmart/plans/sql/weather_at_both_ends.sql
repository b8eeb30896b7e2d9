-- uses: build_fact_trip
WITH zone_hours AS (
    SELECT locationid, date_trunc('hour', observation_time) AS hour_start,
           max(temperature_2m) AS temperature,
           CASE WHEN bool_or(snowfall > 0) THEN 'Snow'
                WHEN bool_or(precipitation > 0) THEN 'Rain/Precipitation'
                ELSE 'Clear/Dry' END AS condition
    FROM taxi_zones
    JOIN weather_hours
        ON lower(trim(weather_hours.borough, ' ')) = lower(trim(taxi_zones.borough, ' '))
    GROUP BY ALL
)
SELECT pu_location_id, do_location_id, pickup_datetime, dropoff_datetime,
       pickup.temperature AS pickup_temperature, pickup.condition AS pickup_condition,
       dropoff.temperature AS dropoff_temperature, dropoff.condition AS dropoff_condition
FROM build_fact_trip
LEFT JOIN zone_hours AS pickup
    ON pickup.locationid = pu_location_id
    AND pickup.hour_start = date_trunc('hour', pickup_datetime)
LEFT JOIN zone_hours AS dropoff
    ON dropoff.locationid = do_location_id
    AND dropoff.hour_start = date_trunc('hour', dropoff_datetime)
