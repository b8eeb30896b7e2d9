SELECT source_url, max(scrape_date::DATE) AS last_scrape_date,
       DATE '2026-06-01' - last_scrape_date AS days_behind, days_behind > 1 AS alarm,
       max(advisory_week_start::DATE) AS latest_week_start
FROM advisory_entries
GROUP BY source_url
