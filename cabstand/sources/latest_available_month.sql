WITH considered AS (
    SELECT run_at, back, date_trunc('month', run_at - to_months(back::INTEGER))::DATE AS candidate
    FROM generate_series(
        TIMESTAMP '2024-01-15 06:00:00', TIMESTAMP '2026-12-15 06:00:00', INTERVAL 1 MONTH
    ) runs(run_at), generate_series(2, 7) distances(back)
)
SELECT
    run_at,
    max(candidate) FILTER (published_at <= run_at) AS file_month,
    min(back::INTEGER) FILTER (published_at <= run_at) AS months_back
FROM considered
LEFT JOIN published_files
    ON lower(split_part(file_path, '/', -1)) = strftime(candidate, 'yellow_tripdata_%Y-%m.parquet')
GROUP BY run_at
