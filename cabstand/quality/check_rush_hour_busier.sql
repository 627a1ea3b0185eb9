-- uses: hourly_patterns
SELECT
    pickup_month,
    avg(total_trips) FILTER (is_rush_hour) AS avg_rush_trips,
    avg(total_trips) FILTER (NOT is_rush_hour) AS avg_nonrush_trips,
    (avg_rush_trips <= avg_nonrush_trips) IS TRUE AS is_violation
FROM hourly_patterns
WHERE NOT is_weekend
GROUP BY pickup_month
