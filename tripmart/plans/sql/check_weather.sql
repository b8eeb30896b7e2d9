-- uses: clean_weather
WITH readings AS (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude, observation_time) AS copy_no
    FROM clean_weather
), verdicts (check_id, column_name, data_quality_check, failed) AS (
    SELECT unnest([
        {a: 'H1', b: 'elevation', c: 'Validity', d: (elevation BETWEEN -500 AND 9000) IS NOT TRUE},
        ('H2', 'latitude', 'Accuracy', (latitude BETWEEN 40.4 AND 41.0) IS NOT TRUE),
        ('H3', 'longitude', 'Accuracy', (longitude BETWEEN -74.3 AND -73.6) IS NOT TRUE),
        ('H4', 'observation_time', 'Completeness', observation_time IS NULL),
        ('H5', 'precipitation', 'Completeness', precipitation IS NULL),
        ('H6', 'rain', 'Completeness', rain IS NULL),
        ('H7', 'snowfall', 'Completeness', snowfall IS NULL),
        ('H8', 'temperature_2m', 'Completeness', temperature_2m IS NULL),
        ('H9', 'timezone', 'Completeness', timezone IS NULL),
        ('H10', 'weather_code', 'Completeness', weather_code IS NULL),
        ('H11', 'wind_speed_10m', 'Completeness', wind_speed_10m IS NULL),
        ('H12', 'observation_time', 'Timeliness', observation_time > '2026-06-01'),
        ('H13', 'precipitation', 'Accuracy', precipitation < 0),
        ('H14', 'rain', 'Accuracy', rain < 0),
        ('H15', 'snowfall', 'Accuracy', snowfall < 0),
        ('H16', 'temperature_2m', 'Validity', temperature_2m NOT BETWEEN -90 AND 60),
        ('H17', 'timezone', 'Consistency', timezone <> 'America/New_York'),
        -- The WMO weather interpretation codes.
        ('H18', 'weather_code', 'Validity',
         weather_code NOT IN (0, 1, 2, 3, 45, 48, 51, 53, 55, 56, 57, 61, 63, 65, 66, 67,
                              71, 73, 75, 77, 80, 81, 82, 85, 86, 95, 96, 99)),
        ('H19', 'wind_speed_10m', 'Validity', wind_speed_10m NOT BETWEEN 0 AND 500),
        ('H20', 'latitude, longitude, observation_time', 'Uniqueness', copy_no = 2)
    ], recursive := true)
    FROM readings
)
SELECT check_id, column_name, data_quality_check, count(*) FILTER (failed) AS failed_rows,
       count(*) AS total_rows, round(failed_rows * 10000 / total_rows) / 100 AS percentage,
       if(failed_rows = 0, 'PASS', if(failed_rows * 20 < total_rows, 'WARN', 'FAIL')) AS status
FROM verdicts
GROUP BY check_id, column_name, data_quality_check
