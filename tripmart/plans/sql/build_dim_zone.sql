-- uses: clean_zones
SELECT * FROM clean_zones WHERE location_id IS NOT NULL
