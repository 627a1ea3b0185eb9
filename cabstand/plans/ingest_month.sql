-- uses: conform_landed_files
WITH loaded AS (
    SELECT * FROM raw_trips WHERE contains(lower(_source_file), 'yellow_tripdata_2024-08.parquet')
)
SELECT * FROM loaded
UNION ALL
SELECT * FROM conform_landed_files
WHERE _source_file = 'yellow_tripdata_2024-08.parquet' AND NOT EXISTS (FROM loaded)
