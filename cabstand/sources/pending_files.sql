WITH named AS (
    SELECT lower(split_part(file_path, '/', -1)) AS file_name, published_at FROM published_files
)
SELECT
    TRY_CAST(file_name[17:23] || '-01' AS DATE) AS file_month,
    file_name,
    max(published_at) AS last_published_at,
    max(_loaded_at) AS last_loaded_at,
    CASE
        WHEN last_loaded_at IS NULL THEN 'pending'
        WHEN last_published_at > last_loaded_at THEN 'reissued'
        ELSE 'loaded'
    END AS status
FROM named
LEFT JOIN (SELECT DISTINCT _source_file, _loaded_at FROM raw_trips)
    ON contains(lower(_source_file), file_name)
WHERE regexp_full_match(file_name, 'yellow_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet')
GROUP BY file_name
