-- uses: clean_trips, stage_trips_strict
SELECT *, count(*) AS surplus
FROM (
    SELECT 'clean' AS side, * FROM (FROM clean_trips EXCEPT ALL FROM stage_trips_strict)
    UNION ALL
    SELECT 'staging', * FROM (FROM stage_trips_strict EXCEPT ALL FROM clean_trips)
)
GROUP BY ALL
