-- uses: keyed_entries, clean_advisory_history
SELECT measure, group_value, count(*) AS rows_held, count(DISTINCT closure_bk) AS distinct_keys
FROM (
    SELECT 'raw rows per scrape date', scrape_date, closure_bk FROM keyed_entries
    UNION ALL
    SELECT 'clean rows by times_seen', times_seen::VARCHAR, closure_bk FROM clean_advisory_history
) AS both_layers (measure, group_value, closure_bk)
GROUP BY ALL
