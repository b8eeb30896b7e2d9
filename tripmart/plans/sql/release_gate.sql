-- uses: check_advisories
WITH rules (rule_name, violations) AS (
    SELECT 'pre2026_timestamp_corruption', count(*) FROM green_trips
    WHERE year(lpep_pickup_datetime) < 2026 OR year(lpep_dropoff_datetime) < 2026
    UNION ALL
    SELECT 'dropoff_before_pickup', count(*) FROM green_trips
    WHERE lpep_dropoff_datetime < lpep_pickup_datetime
    UNION ALL
    SELECT 'ehail_fee_present', count(ehail_fee) FROM green_trips
    UNION ALL
    SELECT 'location_id_invalid', count(*) - count(try_cast(locationid AS INTEGER)) FROM taxi_zones
    UNION ALL
    SELECT 'null_grain', count(*) FROM weather_hours
    WHERE latitude IS NULL OR longitude IS NULL OR observation_time IS NULL
    UNION ALL
    SELECT 'duplicate_grain', count(*) - count(DISTINCT (latitude, longitude, observation_time))
    FROM weather_hours
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND observation_time IS NOT NULL
    UNION ALL
    SELECT 'physical_range', count(*) FROM weather_hours
    WHERE temperature_2m NOT BETWEEN -90 AND 60 OR abs(latitude) > 90 OR abs(longitude) > 180
       OR elevation NOT BETWEEN -500 AND 9000
    UNION ALL
    SELECT 'future_observation', count(*) FROM weather_hours WHERE observation_time > '2026-06-01'
    UNION ALL
    SELECT 'advisory_history_broken', sum(failed_rows)::BIGINT FROM check_advisories
    WHERE check_id IN ('V1', 'V5', 'V6', 'V10')
)
SELECT *, violations > 0 AS blocks, max(violations) OVER () = 0 AS release_allowed FROM rules
