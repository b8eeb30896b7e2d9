-- uses: advised_rides
SELECT pu_location_id, do_location_id, pickup_datetime, dropoff_datetime,
       advisory_id, advisory_type, whole_day_advisory_id
FROM advised_rides
