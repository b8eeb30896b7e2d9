-- uses: build_fact_trip
SELECT key_name, key_value, count(*) AS trips
FROM (
    SELECT 'pu_location_id', pu_location_id FROM build_fact_trip
    ANTI JOIN taxi_zones ON locationid = pu_location_id
    UNION ALL
    SELECT 'do_location_id', do_location_id FROM build_fact_trip
    ANTI JOIN taxi_zones ON locationid = do_location_id
    UNION ALL
    SELECT 'pickup_date_hour_key', pickup_date_hour_key FROM build_fact_trip
    ANTI JOIN city_weather
        ON date_trunc('hour', observation_time) = date_trunc('hour', pickup_datetime)
) AS orphans (key_name, key_value)
GROUP BY ALL
