SELECT
    _source_file,
    try_strptime(
        regexp_extract(lower(_source_file), 'tripdata_(\d{4}-(0[1-9]|1[0-2]))', 1), '%Y-%m'
    )::DATE AS file_month,
    count(*) AS row_count,
    count(DISTINCT _loaded_at) AS loads,
    min(_loaded_at) AS first_loaded_at,
    max(_loaded_at) AS last_loaded_at
FROM raw_trips
GROUP BY _source_file
