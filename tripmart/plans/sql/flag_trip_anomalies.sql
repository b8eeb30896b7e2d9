-- uses: clean_trips
SELECT *,
       (vendorid = 6 AND ratecodeid IS NULL) IS TRUE AS flag_vendor6_incomplete,
       (trip_duration_min = 0 AND trip_distance > 0) IS TRUE AS flag_zero_duration_nonzero_distance,
       (trip_duration_min = 0 AND trip_distance = 0 AND fare_amount > 0) IS TRUE
           AS flag_no_real_dropoff,
       (fare_amount < 0 OR total_amount < 0) IS TRUE AS flag_negative_fare,
       (tip_amount < 0) IS TRUE AS flag_negative_tip,
       (passenger_count = 0) IS TRUE AS flag_zero_passengers
FROM clean_trips
