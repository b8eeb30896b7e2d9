-- uses: staging_verdicts
SELECT test_name, column_name, count(*) FILTER (failed) AS failed_rows, count(*) AS total_rows,
       if(failed_rows = 0, 'PASS', if(column_name = 'vendorid', 'WARN', 'ERROR')) AS status
FROM staging_verdicts
GROUP BY test_name, column_name
