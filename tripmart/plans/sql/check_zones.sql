-- uses: clean_zones
WITH zones AS (
    SELECT *, ['Unknown', 'N/A', 'N/a'] AS placeholders, location_id NOT IN (264, 265) AS is_real,
           row_number() OVER (PARTITION BY location_id) AS id_use,
           row_number() OVER (PARTITION BY "zone") AS name_use
    FROM clean_zones
), verdicts (check_id, column_name, data_quality_check, failed) AS (
    SELECT unnest([
        {a: 'Z1', b: 'location_id', c: 'Completeness', d: location_id IS NULL},
        ('Z2', 'location_id', 'Uniqueness', location_id IS NULL OR id_use > 1),
        ('Z3', 'location_id', 'Validity', try_cast(location_id AS INTEGER) IS NULL),
        ('Z4', 'location_id', 'Accuracy', location_id NOT BETWEEN 1 AND 265),
        ('Z5', 'borough', 'Completeness', borough IS NULL AND is_real),
        ('Z6', 'borough', 'Validity', borough IN placeholders),
        ('Z7', 'borough', 'Validity', borough NOT IN placeholders
         AND borough NOT IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR')),
        ('Z8', 'zone', 'Completeness', "zone" IS NULL AND is_real),
        ('Z9', 'zone', 'Uniqueness', "zone" IS NOT NULL AND name_use > 1),
        ('Z10', 'zone', 'Validity', "zone" IN placeholders),
        ('Z11', 'service_zone', 'Completeness', service_zone IS NULL AND is_real),
        ('Z12', 'service_zone', 'Validity', service_zone IN placeholders),
        ('Z13', 'service_zone', 'Validity', service_zone NOT IN placeholders
         AND service_zone NOT IN ('Yellow Zone', 'Boro Zone', 'Airports', 'EWR'))
    ], recursive := true)
    FROM zones
)
SELECT check_id, column_name, data_quality_check, count(*) FILTER (failed) AS failed_rows,
       count(*) AS total_rows, round(failed_rows * 10000 / total_rows) / 100 AS percentage,
       CASE WHEN failed_rows = 0 THEN 'PASS'
            WHEN check_id = 'Z9' THEN if(failed_rows <= 3, 'PASS', 'WARN')
            WHEN check_id IN ('Z6', 'Z10', 'Z12') AND failed_rows * 20 <= total_rows THEN 'WARN'
            ELSE 'FAIL' END AS status
FROM verdicts
GROUP BY check_id, column_name, data_quality_check
