-- uses: clean_trips
WITH dated AS (
    SELECT
        *,
        if(pickup_date < '2025-01-05', 'before', 'after') AS period,
        count(DISTINCT pickup_date) OVER (PARTITION BY period) AS period_days
    FROM clean_trips
)
SELECT
    period, pickup_borough, dropoff_borough, is_rush_hour,
    count(*) AS trips,
    count(*) / max(period_days) AS trips_per_day,
    60 * sum(trip_distance_km) / nullif(sum(trip_duration_minutes), 0) AS speed_kmh,
    avg(total_amount) AS avg_total_amount,
    count(*) FILTER (cbd_congestion_fee > 0) AS charged_trips,
    sum(greatest(cbd_congestion_fee, 0)) AS fee_revenue
FROM dated
GROUP BY ALL
