-- uses: check_trips, check_weather, check_zones, check_advisories
SELECT 'Green Taxi' AS dataset, * FROM check_trips
UNION ALL SELECT 'Weather', * FROM check_weather
UNION ALL SELECT 'Taxi Zones', * FROM check_zones
UNION ALL SELECT 'Traffic Advisory', * FROM check_advisories
