-- uses: conform_landed_files
WITH loaded AS (
    SELECT * EXCLUDE (_loaded_at, _source_file) FROM raw_trips
    WHERE contains(lower(_source_file), 'yellow_tripdata_2025-11.parquet')
), reissued AS (
    SELECT * EXCLUDE (_loaded_at, _source_file) FROM conform_landed_files
    WHERE _source_file = 'yellow_tripdata_2025-11.parquet'
), marked AS (
    SELECT *, 'old' AS mark FROM loaded
    UNION ALL SELECT *, 'new' FROM reissued
    UNION ALL SELECT *, 'differs' FROM (FROM loaded EXCEPT ALL FROM reissued)
    UNION ALL SELECT *, 'differs' FROM (FROM reissued EXCEPT ALL FROM loaded)
)
SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount,
    CASE
        WHEN NOT bool_or(mark = 'old') THEN 'added'
        WHEN NOT bool_or(mark = 'new') THEN 'removed'
        ELSE 'changed'
    END AS change,
    count(*) FILTER (mark = 'old') AS old_rows,
    count(*) FILTER (mark = 'new') AS new_rows
FROM marked
GROUP BY ALL
HAVING bool_or(mark = 'differs')
