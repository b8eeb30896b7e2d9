-- uses: clean_advisory_history
SELECT count(*) AS rows_total, count(*) FILTER (is_current) AS rows_current,
       count(DISTINCT first_seen_scrape) AS scrapes_held
FROM clean_advisory_history
