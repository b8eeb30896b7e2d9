-- uses: build_fact_trip, build_dim_zone, build_dim_date, build_dim_weather, build_dim_advisory
-- uses: report_sizes
WITH counts (dataset, check_id, column_name, data_quality_check, failed_rows, total_rows) AS (
    SELECT 'dim_zone', 'M1', 'location_id', 'Uniqueness',
           count(*) - count(DISTINCT location_id), count(*) FROM build_dim_zone
    UNION ALL
    SELECT 'dim_date', 'M2', 'date_hour_key', 'Uniqueness',
           count(*) - count(DISTINCT date_hour_key), count(*) FROM build_dim_date
    UNION ALL
    SELECT 'dim_weather', 'M3', 'date_hour_key', 'Uniqueness',
           count(*) - count(DISTINCT date_hour_key), count(*) FROM build_dim_weather
    UNION ALL
    SELECT 'dim_advisory', 'M4', 'advisory_id', 'Uniqueness',
           count(*) - count(DISTINCT advisory_id), count(*) FROM build_dim_advisory
    UNION ALL
    SELECT 'fact_trip', id, label, 'Consistency', count(*) FILTER (known IS NOT TRUE), count(*)
    FROM (SELECT unnest([
              {id: 'M5', label: 'pu_location_id (dim_zone)',
               known: pu_location_id IN (SELECT location_id FROM build_dim_zone)},
              ('M6', 'do_location_id (dim_zone)',
               do_location_id IN (SELECT location_id FROM build_dim_zone)),
              ('M7', 'pickup_date_hour_key (dim_date)',
               pickup_date_hour_key IN (SELECT date_hour_key FROM build_dim_date)),
              ('M8', 'pickup_date_hour_key (dim_weather)',
               pickup_date_hour_key IN (SELECT date_hour_key FROM build_dim_weather))
          ], recursive := true)
          FROM build_fact_trip)
    GROUP BY id, label
    UNION ALL
    SELECT report, 'M' || (8 + report_no), 'total_trips', 'Accuracy',
           abs(total_trips - facts), facts
    FROM (SELECT *, (SELECT count(*) FROM build_fact_trip) AS facts FROM report_sizes)
)
SELECT *, round(failed_rows * 10000 / nullif(total_rows, 0)) / 100 AS percentage,
       if(failed_rows = 0, 'PASS', if(failed_rows * 20 < total_rows, 'WARN', 'FAIL')) AS status
FROM counts
