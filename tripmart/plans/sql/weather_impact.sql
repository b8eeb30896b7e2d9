-- uses: build_fact_trip, build_dim_weather
SELECT if(snowfall > 0, 'Snow', if(precipitation > 0, 'Rain/Precipitation', 'Clear/Dry'))
           AS weather_condition,
       round(sum(round(temperature_2m * 1e6)) / (count(temperature_2m) * 1e5)) / 10
           AS avg_temperature_c,
       count(*) AS total_trips,
       round(avg(round(trip_distance * 100))) / 100 AS avg_distance_miles,
       round(avg(round(trip_duration_min * 100))) / 100 AS avg_duration_minutes
FROM build_fact_trip
JOIN build_dim_weather ON date_hour_key = pickup_date_hour_key
GROUP BY ALL
