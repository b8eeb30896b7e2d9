WITH capitalised AS (
    SELECT locationid AS location_id,
           [list_reduce([upper(word[1]) || word[2:] FOR word IN split(lower(trim(name, ' ')), ' ')],
                        lambda so_far, word: so_far || ' ' || word)
            FOR name IN [borough, "zone", service_zone]] AS names
    FROM taxi_zones
)
SELECT location_id,
       if(names[1] = 'Ewr', 'EWR', names[1]) AS borough,
       CASE names[2] WHEN 'Soho' THEN 'SoHo'
                     WHEN 'Laguardia Airport' THEN 'LaGuardia Airport'
                     WHEN 'Jfk Airport' THEN 'JFK Airport'
                     WHEN 'Dumbo/vinegar Hill' THEN 'DUMBO/Vinegar Hill'
                     ELSE names[2] END AS "zone",
       if(names[3] = 'Ewr', 'EWR', names[3]) AS service_zone
FROM capitalised
