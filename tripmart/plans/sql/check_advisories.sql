-- uses: keyed_entries, clean_advisory_history
WITH entries AS (
    SELECT *, seen_on = max(seen_on) OVER () AS is_latest,
           closure_bk NOT IN (SELECT closure_bk FROM clean_advisory_history) AS is_lost
    FROM keyed_entries
), counts (check_id, column_name, data_quality_check, failed_rows, total_rows) AS (
    SELECT unnest([
        {a: 'V1', b: 'ALL_COLUMNS (raw, latest scrape)', c: 'Completeness',
         d: (count(*) = 0)::BIGINT, e: count(*)},
        ('V2', 'location_name (raw)', 'Validity',
         (count(DISTINCT location_name) <= 20)::BIGINT, count(DISTINCT location_name)),
        ('V9', 'closure_bk (raw and clean)', 'Accuracy',
         count(DISTINCT closure_bk) FILTER (is_lost), count(DISTINCT closure_bk))
    ], recursive := true)
    FROM entries
    WHERE is_latest
    UNION ALL
    SELECT unnest([
        {a: 'V3', b: 'advisory_sk (raw)', c: 'Uniqueness',
         d: count(*) - count(DISTINCT (seen_on, closure_bk)), e: count(*)},
        ('V4', 'scrape_date (raw)', 'Timeliness',
         count(*) FILTER (seen_on > '2026-06-01'), count(*))
    ], recursive := true)
    FROM entries
    UNION ALL
    SELECT unnest([
        {a: 'V5', b: 'closure_bk (clean)', c: 'Uniqueness',
         d: count(*) - count(DISTINCT closure_bk)},
        ('V6', 'closure_bk (clean)', 'Completeness', count(*) - count(closure_bk)),
        ('V7', 'effective_from, effective_to (clean)', 'Validity',
         count(*) FILTER (effective_from > effective_to)),
        ('V8', 'borough (clean)', 'Validity', count(*) FILTER (borough NOT IN
            ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'Crossings'))),
        ('V10', 'times_seen (clean)', 'Consistency',
         count(*) FILTER (times_seen > (SELECT count(DISTINCT seen_on) FROM entries)))
    ], recursive := true), count(*)
    FROM clean_advisory_history
)
SELECT *, round(failed_rows * 10000 / nullif(total_rows, 0)) / 100 AS percentage,
       CASE WHEN failed_rows = 0 THEN 'PASS'
            WHEN check_id IN ('V2', 'V7', 'V8') AND failed_rows * 20 < total_rows THEN 'WARN'
            ELSE 'FAIL' END AS status
FROM counts
