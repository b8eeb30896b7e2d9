-- uses: build_fact_trip
SELECT pu_location_id, do_location_id,
       row_number() OVER (PARTITION BY pu_location_id ORDER BY count(*) DESC, do_location_id)
           AS flow_rank,
       count(*) AS total_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pu_location_id) AS trip_share
FROM build_fact_trip
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY pu_location_id, do_location_id
QUALIFY flow_rank <= 10
