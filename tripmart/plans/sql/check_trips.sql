-- uses: fenced_trips
WITH trips AS (
    SELECT *, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff,
           trip_duration_min AS mins, trip_distance AS miles,
           row_number() OVER (PARTITION BY fenced_trips) AS copy_no
    FROM fenced_trips
), verdicts (check_id, column_name, data_quality_check, grade, failed) AS (
    SELECT unnest([
        {a: 'T1', b: 'lpep_pickup_datetime', c: 'Completeness', d: 'FAIL', e: pickup IS NULL},
        ('T2', 'lpep_dropoff_datetime', 'Completeness', 'FAIL', dropoff IS NULL),
        ('T3', 'pulocationid', 'Completeness', 'FAIL', pulocationid IS NULL),
        ('T4', 'dolocationid', 'Completeness', 'FAIL', dolocationid IS NULL),
        ('T5', 'total_amount', 'Completeness', 'FAIL', total_amount IS NULL),
        ('T6', 'ehail_fee', 'Completeness', 'WARN', ehail_fee IS NULL),
        ('T7', 'vendorid, ratecodeid', 'Completeness', 'WARN', vendorid = 6 AND ratecodeid IS NULL),
        ('T8', 'pulocationid', 'Validity', 'WARN', pulocationid NOT BETWEEN 1 AND 263),
        ('T9', 'dolocationid', 'Validity', 'WARN', dolocationid NOT BETWEEN 1 AND 263),
        ('T10', 'vendorid', 'Validity', 'WARN', vendorid NOT IN (1, 2, 7)),
        ('T11', 'ratecodeid', 'Validity', 'FAIL', ratecodeid NOT IN (1, 2, 3, 4, 5, 6, 99)),
        ('T12', 'payment_type', 'Validity', 'FAIL', payment_type NOT BETWEEN 1 AND 6),
        ('T13', 'trip_type', 'Validity', 'FAIL', trip_type NOT IN (1, 2)),
        ('T14', 'passenger_count', 'Validity', 'WARN', passenger_count < 1),
        ('T15', 'lpep_pickup_datetime', 'Timeliness', 'FAIL',
         pickup < '2026-03-01' OR pickup >= '2026-06-01'),
        ('T16', 'lpep_pickup_datetime', 'Timeliness', 'WARN', pickup < '2026-03-01'),
        ('T17', 'lpep_dropoff_datetime', 'Consistency', 'FAIL', dropoff < pickup),
        ('T18', 'trip_duration_min', 'Consistency', 'WARN', mins = 0 AND miles > 0),
        ('T19', 'trip_duration_min', 'Consistency', 'WARN',
         mins = 0 AND miles = 0 AND fare_amount > 0),
        ('T20', 'trip_duration_min', 'Consistency', 'WARN', mins > 180),
        ('T21', 'fare_amount', 'Accuracy', 'WARN', fare_amount < 0),
        ('T22', 'total_amount', 'Accuracy', 'WARN', total_amount < 0),
        ('T23', 'tip_amount', 'Accuracy', 'WARN', tip_amount < 0),
        ('T24', 'trip_distance', 'Accuracy', 'WARN', miles > 100),
        ('T25', 'trip_distance', 'Accuracy', 'WARN', miles < lower_fence OR miles > upper_fence),
        ('T26', 'ALL_COLUMNS', 'Uniqueness', 'FAIL', copy_no > 1)
    ], recursive := true)
    FROM trips
)
SELECT check_id, column_name, data_quality_check, count(*) FILTER (failed) AS failed_rows,
       count(*) AS total_rows, round(failed_rows * 10000 / total_rows) / 100 AS percentage,
       if(failed_rows = 0, 'PASS', grade) AS status
FROM verdicts
GROUP BY check_id, column_name, data_quality_check, grade
