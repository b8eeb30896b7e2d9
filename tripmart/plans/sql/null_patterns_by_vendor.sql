SELECT vendorid, null_columns, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY vendorid) AS share_of_vendor,
       count(*) / sum(count(*)) OVER (PARTITION BY null_columns) AS share_of_pattern
FROM (SELECT vendorid, to_json(green_trips) AS trip,
             coalesce(array_to_string(list_sort(
                 [name FOR name IN json_keys(trip) IF json_type(trip, name) = 'NULL']), ','), '')
                 AS null_columns
      FROM green_trips)
GROUP BY vendorid, null_columns
