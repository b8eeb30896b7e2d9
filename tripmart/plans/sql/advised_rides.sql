-- Rides with their advisories, by the plain range join that the library avoids.
-- uses: build_fact_trip, clean_zones, build_dim_advisory
WITH rides AS (
    SELECT pu_location_id, do_location_id, pickup_datetime, dropoff_datetime, borough,
           min(trip_duration_min) AS trip_duration_min, min(total_amount) AS total_amount
    FROM build_fact_trip
    JOIN clean_zones ON location_id = pu_location_id
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY effective_from DESC, advisory_id) AS place
    FROM build_dim_advisory
), matched AS (
    SELECT rides.*, min(place) AS whole_day_place,
           min(place) FILTER (pickup_datetime <= effective_to::TIMESTAMP) AS strict_place
    FROM rides
    LEFT JOIN ranked
        ON lower(trim(ranked.borough, ' ')) = lower(rides.borough)
        AND pickup_datetime::DATE BETWEEN effective_from AND effective_to
    GROUP BY ALL
)
SELECT matched.*, winner.advisory_id, coalesce(winner.advisory_type, 'None') AS advisory_type,
       whole_day.advisory_id AS whole_day_advisory_id
FROM matched
LEFT JOIN ranked AS winner ON winner.place = strict_place
LEFT JOIN ranked AS whole_day ON whole_day.place = whole_day_place
