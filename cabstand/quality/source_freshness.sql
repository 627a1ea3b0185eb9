SELECT
    as_of,
    last_loaded_at,
    (epoch_us(as_of) - epoch_us(last_loaded_at)) / 86400000000 AS age_days,
    if(age_days <= 65, 'pass', 'warn') AS status
FROM generate_series(
    TIMESTAMP '2026-02-15 06:00:00', TIMESTAMP '2026-04-15 06:00:00', INTERVAL 1 MONTH
) checks(as_of), (SELECT max(_loaded_at) AS last_loaded_at FROM raw_trips)
