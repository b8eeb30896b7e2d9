-- Flattened hours that have a place and a time, the winner of each key first.
-- uses: load_weather_json
SELECT hours.*, fetched_at,
       row_number() OVER (PARTITION BY latitude, longitude, observation_time
                          ORDER BY fetched_at DESC, response_id DESC, hour_no DESC) AS recency
FROM load_weather_json AS hours
JOIN weather_responses USING (response_id)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND observation_time IS NOT NULL
