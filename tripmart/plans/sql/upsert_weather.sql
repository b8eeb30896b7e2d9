-- uses: keyed_hours
SELECT * EXCLUDE (hour_no, fetched_at, recency),
       CASE WHEN fetched_at < '2026-05-01' THEN 'kept'
            WHEN min(fetched_at) OVER same_key < '2026-05-01' THEN 'updated'
            ELSE 'inserted' END AS change_type
FROM keyed_hours
WINDOW same_key AS (PARTITION BY latitude, longitude, observation_time)
QUALIFY recency = 1
