-- uses: check_mart
SELECT 'dataset_status' AS panel, dataset, status, NULL AS data_quality_check,
       count(*) AS check_count
FROM check_mart GROUP BY dataset, status
UNION ALL
SELECT 'dimension', NULL, NULL, data_quality_check, count(*)
FROM check_mart GROUP BY data_quality_check
UNION ALL
SELECT 'status', NULL, status, NULL, count(check_id)
FROM (SELECT unnest(['PASS', 'WARN', 'FAIL']) AS status)
LEFT JOIN check_mart USING (status) GROUP BY status
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*) FROM check_mart
