-- uses: report_sizes, clean_trips, clean_weather, clean_zones, clean_advisory_history
-- uses: build_dim_advisory, build_dim_date, build_dim_weather, build_dim_zone, build_fact_trip
SELECT 'bi_visualization' AS layer, report AS job_name, row_count, total_trips FROM report_sizes
UNION ALL SELECT 'clean', 'clean_trips', count(*), NULL FROM clean_trips
UNION ALL SELECT 'clean', 'clean_weather', count(*), NULL FROM clean_weather
UNION ALL SELECT 'clean', 'clean_zones', count(*), NULL FROM clean_zones
UNION ALL SELECT 'clean', 'clean_advisory_history', count(*), NULL FROM clean_advisory_history
UNION ALL SELECT 'mart', 'build_dim_advisory', count(*), NULL FROM build_dim_advisory
UNION ALL SELECT 'mart', 'build_dim_date', count(*), NULL FROM build_dim_date
UNION ALL SELECT 'mart', 'build_dim_weather', count(*), NULL FROM build_dim_weather
UNION ALL SELECT 'mart', 'build_dim_zone', count(*), NULL FROM build_dim_zone
UNION ALL SELECT 'mart', 'build_fact_trip', count(*), NULL FROM build_fact_trip
UNION ALL
-- Each month of trips has 21 columns, and the three other profiled tables have 35 together.
SELECT 'validation', 'profile_raw_tables', 21 * count(DISTINCT source_month) + 35, NULL
FROM green_trips
UNION ALL
SELECT 'validation', *, NULL
FROM (VALUES ('check_trips', 26), ('check_weather', 20), ('check_zones', 13),
             ('check_advisories', 10), ('quality_scorecard', 69))
