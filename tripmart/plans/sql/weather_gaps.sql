WITH observed AS (
    SELECT DISTINCT latitude, longitude, date_trunc('hour', observation_time) AS hour_start
    FROM weather_hours
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND observation_time <= '2026-06-01'
)
SELECT latitude, longitude, hour_start + INTERVAL 1 HOUR AS gap_start,
       lead(hour_start) OVER (PARTITION BY latitude, longitude ORDER BY hour_start)
           - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', hour_start, gap_end) AS hours_missing
FROM observed
QUALIFY hours_missing > 0
