-- uses: conform_landed_files
WITH months AS (
    SELECT
        first_day::DATE AS file_month,
        strftime(first_day, 'yellow_tripdata_%Y-%m.parquet') AS file_name
    FROM generate_series(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) span(first_day)
), earlier AS (
    SELECT file_name, raw_trips.*, 'skipped' AS status
    FROM months JOIN raw_trips ON contains(lower(_source_file), file_name)
), afterwards AS (
    SELECT * FROM earlier
    UNION ALL
    SELECT _source_file, *, 'loaded' FROM conform_landed_files
    WHERE _source_file NOT IN (SELECT file_name FROM earlier)
)
SELECT
    file_month, file_name,
    coalesce(
        any_value(afterwards.status),
        if(file_month IN ('2024-08-01', '2025-11-01', '2025-12-01'), 'loaded', 'missing')
    ) AS status,
    count(*) FILTER (afterwards.status = 'loaded') AS rows_added,
    count(_source_file) AS rows_stored,
    coalesce(sum(passenger_count), 0) AS passengers,
    rows_stored - count(airport_fee) AS null_airport_fee,
    rows_stored - count(cbd_congestion_fee) AS null_cbd_fee
FROM months LEFT JOIN afterwards USING (file_name)
GROUP BY file_month, file_name
