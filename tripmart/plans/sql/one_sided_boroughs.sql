SELECT lower(trim(borough, ' ')) AS borough, min(side) AS only_in
FROM (SELECT borough, 'zones' AS side FROM taxi_zones
      UNION SELECT borough, 'weather' FROM weather_hours)
WHERE borough IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT side) = 1
