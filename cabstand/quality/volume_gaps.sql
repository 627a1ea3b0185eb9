-- uses: check_daily_volume
WITH judged AS (
    SELECT *, median(total_trips) OVER () AS usual, total_trips < usual / 4 AS is_low
    FROM check_daily_volume
), numbered AS (
    SELECT *, count(*) FILTER (NOT is_low) OVER (ORDER BY pickup_date) AS run FROM judged
)
SELECT
    min(pickup_date) AS first_date, max(pickup_date) AS last_date, count(*)::INTEGER AS days,
    sum(total_trips)::BIGINT AS trips, max(usual)::BIGINT AS median_trips
FROM numbered
WHERE is_low
GROUP BY run
