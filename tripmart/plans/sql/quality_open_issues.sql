-- uses: quality_scorecard
SELECT row_number() OVER (ORDER BY status, percentage DESC NULLS LAST, check_id) AS issue_no, *
FROM quality_scorecard
WHERE status <> 'PASS'
