-- uses: clean_advisory_history
SELECT closure_bk, first_seen_scrape, last_seen_scrape, times_seen, is_current
FROM clean_advisory_history
