-- uses: clean_advisory_history
SELECT closure_bk AS advisory_id, section_id, entry_type AS advisory_type,
       advisory_text AS description, borough, location_name, street_name, from_street, to_street,
       coalesce(effective_from, advisory_week_start) AS effective_from,
       coalesce(effective_to, advisory_week_end) AS effective_to
FROM clean_advisory_history
