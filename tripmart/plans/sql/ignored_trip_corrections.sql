-- uses: merge_trip_redelivery
SELECT delivered.*
FROM (FROM trip_redelivery EXCEPT ALL FROM merge_trip_redelivery) AS delivered
ANTI JOIN green_trips AS held ON held IS NOT DISTINCT FROM delivered
