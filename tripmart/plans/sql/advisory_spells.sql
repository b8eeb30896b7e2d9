-- uses: keyed_entries
WITH scrapes AS (
    SELECT seen_on, lag(seen_on) OVER (ORDER BY seen_on) AS previous_scrape,
           lead(seen_on) OVER (ORDER BY seen_on) AS next_scrape
    FROM (SELECT DISTINCT seen_on FROM keyed_entries)
), sightings AS (
    SELECT *, (lag(seen_on) OVER (PARTITION BY closure_bk ORDER BY seen_on) = previous_scrape)
              IS NOT TRUE AS starts_spell
    FROM (SELECT DISTINCT closure_bk, seen_on FROM keyed_entries)
    JOIN scrapes USING (seen_on)
), numbered AS (
    SELECT *, count(*) FILTER (starts_spell) OVER (PARTITION BY closure_bk ORDER BY seen_on)
              AS spell_no
    FROM sightings
)
SELECT closure_bk, spell_no, min(seen_on) AS first_seen, max(seen_on) AS last_seen,
       last(next_scrape ORDER BY seen_on) AS closed_on, count(*) AS scrapes
FROM numbered
GROUP BY ALL
