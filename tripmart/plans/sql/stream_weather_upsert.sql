-- uses: keyed_hours
SELECT * EXCLUDE (hour_no, recency) FROM keyed_hours WHERE recency = 1
