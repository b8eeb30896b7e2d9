-- uses: build_fact_trip, clean_zones, build_dim_advisory
WITH borough_days AS (
    SELECT borough, pickup_datetime::DATE AS pickup_date, count(*) AS trips,
           avg(round(trip_duration_min * 100)) AS duration
    FROM build_fact_trip
    JOIN clean_zones ON location_id = pu_location_id
    WHERE borough IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT *, (SELECT count(*) FROM build_dim_advisory AS advisory
               WHERE lower(trim(advisory.borough, ' ')) = lower(borough_days.borough)
                 AND pickup_date BETWEEN effective_from AND effective_to) AS active
    FROM borough_days
)
SELECT borough, count(*) AS days, avg(active) AS avg_active_advisories,
       nullif(corr(active, trips), 'nan') AS trips_correlation,
       nullif(corr(active, duration), 'nan') AS duration_correlation
FROM counted
GROUP BY borough
