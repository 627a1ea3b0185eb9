WITH cells AS (
    SELECT
        _source_file,
        column_name,
        if(printed IN ('-0.0', '-nan'), printed[2:], printed) AS value,
        if(column_name = 'store_and_fwd_flag', NULL, nullif(TRY_CAST(printed AS DOUBLE), 'NaN'))
            AS number
    FROM (SELECT COLUMNS(* EXCLUDE (_loaded_at))::VARCHAR FROM raw_trips)
    UNPIVOT INCLUDE NULLS (printed FOR column_name IN (COLUMNS(* EXCLUDE (_source_file))))
)
SELECT
    _source_file, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count, count(value) = 0 AS is_absent,
    min(number) AS min_value, max(number) AS max_value
FROM cells
GROUP BY ALL
