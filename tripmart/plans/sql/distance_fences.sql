-- The exact interquartile fences of the clean distances.
-- uses: clean_trips
SELECT greatest(0, q1 - 1.5 * (q3 - q1))::DOUBLE AS lower_fence,
       (q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_fence
FROM (SELECT quantile_disc(trip_distance, 0.25)::DECIMAL(18, 2) AS q1,
             quantile_disc(trip_distance, 0.75)::DECIMAL(18, 2) AS q3
      FROM clean_trips)
