-- uses: keyed_entries
SELECT seen_on AS scrape_date, count(*) AS rows_landed, count(DISTINCT closure_bk) AS distinct_keys,
       count(DISTINCT location_name) AS locations
FROM keyed_entries
GROUP BY seen_on
