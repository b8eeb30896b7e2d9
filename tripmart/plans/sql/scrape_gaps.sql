WITH covered AS (
    SELECT source_url, seen_on, max(seen_on) OVER () AS newest,
           lead(seen_on) OVER (PARTITION BY source_url ORDER BY seen_on) AS next_scrape
    FROM (SELECT DISTINCT source_url, scrape_date::DATE AS seen_on FROM advisory_pages)
)
SELECT source_url, seen_on + 1 AS gap_start, coalesce(next_scrape - 1, newest) AS gap_end,
       gap_end - seen_on AS days_missed, next_scrape IS NULL AS is_open
FROM covered
WHERE days_missed > 0
