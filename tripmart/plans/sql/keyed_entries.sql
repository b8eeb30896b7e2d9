-- Raw advisory entries with the key that identifies them across scrapes.
SELECT *, scrape_date::DATE AS seen_on,
       sha256(section_id || '|' || location_name || '|' || coalesce(detail_label, '~') || '|'
              || advisory_text) AS closure_bk
FROM advisory_entries
