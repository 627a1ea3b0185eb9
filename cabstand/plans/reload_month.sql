-- uses: conform_landed_files
SELECT
    _source_file,
    count(*) AS row_count,
    coalesce(sum(round(total_amount * 100)) FILTER (isfinite(total_amount)), 0)::BIGINT
        AS total_cents,
    min(_loaded_at) AS first_loaded_at,
    max(_loaded_at) AS last_loaded_at
FROM (
    FROM raw_trips WHERE NOT contains(lower(_source_file), 'yellow_tripdata_2025-11.parquet')
    UNION ALL
    FROM conform_landed_files WHERE _source_file = 'yellow_tripdata_2025-11.parquet'
)
GROUP BY _source_file
