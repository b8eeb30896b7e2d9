-- uses: keyed_entries
SELECT closure_bk,
       CASE WHEN max(age) = 1 THEN 'new'
            WHEN bool_or(age = 1) AND bool_or(age = 2) THEN 'seen_again'
            WHEN bool_or(age = 1) THEN 'reopened'
            WHEN bool_or(age = 2) THEN 'closed'
            ELSE 'unchanged' END AS change_type,
       min(seen_on) AS first_seen_scrape, max(seen_on) AS last_seen_scrape,
       count(DISTINCT seen_on) AS times_seen, bool_or(age = 1) AS is_current
FROM (SELECT *, dense_rank() OVER (ORDER BY seen_on DESC) AS age FROM keyed_entries)
GROUP BY closure_bk
