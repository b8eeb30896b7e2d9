-- uses: quality_scorecard
SELECT 'dataset_status' AS panel, dataset, status, count(*) AS check_count
FROM quality_scorecard GROUP BY ALL
UNION ALL
SELECT 'status', NULL, status, count(check_id)
FROM (SELECT unnest(['PASS', 'WARN', 'FAIL']) AS status)
LEFT JOIN quality_scorecard USING (status) GROUP BY status
UNION ALL
SELECT 'total', NULL, NULL, count(*) FROM quality_scorecard
