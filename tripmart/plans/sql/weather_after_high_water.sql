-- uses: keyed_hours
WITH runs AS (
    SELECT fetch_date,
           (SELECT max(observation_time) FROM keyed_hours WHERE fetched_at::DATE < fetch_date)
               AS high_water
    FROM (SELECT DISTINCT fetched_at::DATE AS fetch_date FROM weather_responses)
), counted AS (
    SELECT fetch_date, high_water, count(observation_time) AS rows_offered,
           count(*) FILTER (observation_time <= high_water) AS rows_skipped,
           count(DISTINCT (latitude, longitude, observation_time))
               FILTER (observation_time > coalesce(high_water, '-infinity')) AS rows_loaded
    FROM runs
    LEFT JOIN keyed_hours ON fetched_at::DATE = fetch_date
    GROUP BY ALL
)
SELECT *, sum(rows_loaded) OVER (ORDER BY fetch_date)::BIGINT AS rows_held FROM counted
