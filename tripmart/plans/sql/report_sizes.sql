-- The rows and trips of each published report, in the order in which the mart checks them.
-- uses: borough_flows, top_pickup_zones, temporal_patterns
-- uses: weather_impact, advisory_impact, kpi_summary
SELECT report_no, report, row_count, coalesce(trips, 0)::BIGINT AS total_trips
FROM (
    SELECT 1, 'borough_flows', count(*), sum(total_trips) FROM borough_flows
    UNION ALL SELECT 2, 'top_pickup_zones', count(*), sum(total_trips) FROM top_pickup_zones
    UNION ALL SELECT 3, 'temporal_patterns', count(*), sum(total_trips) FROM temporal_patterns
    UNION ALL SELECT 4, 'weather_impact', count(*), sum(total_trips) FROM weather_impact
    UNION ALL SELECT 5, 'advisory_impact', count(*), sum(total_trips) FROM advisory_impact
    UNION ALL SELECT 6, 'kpi_summary', count(*), sum(total_trips) FROM kpi_summary
) AS sizes (report_no, report, row_count, trips)
