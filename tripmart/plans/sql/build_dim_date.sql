-- uses: clean_trips
SELECT try_cast(strftime(start, '%Y%m%d%H') AS INTEGER) AS date_hour_key, start::DATE AS full_date,
       hour(start) AS pickup_hour, year(start) AS year, month(start) AS month, day(start) AS day,
       dayname(start) AS day_of_week, isodow(start) > 5 AS is_weekend
FROM (SELECT DISTINCT date_trunc('hour', lpep_pickup_datetime) AS start FROM clean_trips)
WHERE start IS NOT NULL
