-- uses: clean_trips
SELECT
    midnight::DATE AS pickup_date,
    count(trip_id) AS total_trips,
    total_trips < 50000 AS is_violation
FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) calendar(midnight)
LEFT JOIN clean_trips ON clean_trips.pickup_date = midnight::DATE
GROUP BY midnight
