WITH sources (table_name, whole_row, key_parts) AS (
    SELECT 'green_trips', to_json(green_trips),
           json_array(vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid,
                      dolocationid, trip_distance, fare_amount)::VARCHAR[]
    FROM green_trips
    UNION ALL
    SELECT 'weather_hours', to_json(weather_hours),
           json_array(latitude, longitude, observation_time)::VARCHAR[]
    FROM weather_hours
    UNION ALL
    SELECT 'taxi_zones', to_json(taxi_zones), ["zone"] FROM taxi_zones
    UNION ALL
    SELECT 'advisory_entries', to_json(advisory_entries),
           [scrape_date, section_id, location_name, advisory_text, coalesce(detail_label, '~')]
    FROM advisory_entries
), numbered AS (
    SELECT *, list_count(key_parts) = len(key_parts) AS is_complete,
           row_number() OVER (PARTITION BY table_name, key_parts) AS key_use
    FROM sources
)
SELECT table_name, count(*) AS total_rows,
       count(*) - count(DISTINCT whole_row) AS surplus_whole_rows,
       count(*) FILTER (NOT is_complete OR key_use > 1) AS surplus_with_nulls,
       count(*) FILTER (is_complete AND key_use > 1) AS surplus_without_nulls,
       count(*) FILTER (key_use = 2) AS repeated_groups
FROM numbered
GROUP BY table_name
