-- uses: judged_trips
SELECT * FROM judged_trips WHERE outside_window OR dropoff_before_pickup OR distance_too_large
