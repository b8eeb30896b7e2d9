-- uses: clean_advisory_history
SELECT closure_bk, location_name, advisory_text, first_seen_scrape, last_seen_scrape, is_current
FROM clean_advisory_history
WHERE DATE '2026-04-15' BETWEEN first_seen_scrape AND last_seen_scrape
