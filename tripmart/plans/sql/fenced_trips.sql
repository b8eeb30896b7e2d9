-- Clean trips beside the fences of their distances.
-- uses: clean_trips, distance_fences
SELECT *, (SELECT lower_fence FROM distance_fences) AS lower_fence,
       (SELECT upper_fence FROM distance_fences) AS upper_fence
FROM clean_trips
