-- uses: keyed_entries
WITH sightings AS (
    SELECT * FROM keyed_entries
    QUALIFY row_number() OVER (PARTITION BY closure_bk, seen_on ORDER BY entry_id) = 1
)
SELECT closure_bk, section_id, section_name,
       if(contains(section_name, 'Crossings'), 'Crossings', split_part(section_name, '/', 1))
           AS borough,
       location_name, entry_type, detail_label, street_name, from_street, to_street, advisory_text,
       date_first_mentioned::DATE AS effective_from,
       (arg_max(date_last_mentioned, seen_on) OVER advisory)::DATE AS effective_to,
       advisory_week_start::DATE AS advisory_week_start,
       advisory_week_end::DATE AS advisory_week_end,
       seen_on AS first_seen_scrape,
       max(seen_on) OVER advisory AS last_seen_scrape,
       max(seen_on) OVER advisory = max(seen_on) OVER () AS is_current,
       count(*) OVER advisory AS times_seen,
       source_url
FROM sightings
WINDOW advisory AS (PARTITION BY closure_bk)
QUALIFY seen_on = min(seen_on) OVER advisory
