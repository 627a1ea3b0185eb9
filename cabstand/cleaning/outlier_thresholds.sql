WITH measured AS (
    SELECT 'distance_km' AS metric, trip_distance * 1.60934::DOUBLE AS value FROM raw_trips
    WHERE NOT isnan(trip_distance)
    UNION ALL
    SELECT 'duration_minutes', date_diff(
        'minute',
        date_trunc('minute', tpep_pickup_datetime),
        date_trunc('minute', tpep_dropoff_datetime)
    )
    FROM raw_trips
)
SELECT
    metric, cap::DOUBLE AS cap, count(value) AS value_count, quantile_cont(value, 0.99) AS p99,
    count(*) FILTER (value > cap) AS above_cap
FROM (VALUES ('distance_km', 35), ('duration_minutes', 75)) caps(metric, cap)
LEFT JOIN measured USING (metric)
GROUP BY metric, cap
