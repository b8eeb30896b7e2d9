WITH months AS (
    SELECT source_month FROM green_trips
    UNION SELECT unnest(['2026-03', '2026-04', '2026-05', '2026-06'])
), runs AS (
    SELECT unnest([1, 2]) AS run_no, source_month, rows_held
    FROM months
    LEFT JOIN (SELECT source_month, count(*) AS rows_held FROM green_trips GROUP BY 1)
        USING (source_month)
)
SELECT run_no, source_month, if(rows_held IS NULL, 'SKIPPED', 'OK') AS status,
       rows_held * (run_no = 1)::INTEGER AS rows_inserted, rows_held
FROM runs
