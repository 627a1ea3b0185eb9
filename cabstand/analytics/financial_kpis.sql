-- uses: clean_trips
SELECT
    grouping(pickup_month, pickup_borough, payment_type_id)::INTEGER AS rollup_level,
    pickup_month, pickup_borough, payment_type_id,
    count(*) AS trips,
    sum(total_amount::DECIMAL(27, 6))::DOUBLE AS revenue,
    sum(fare_amount::DECIMAL(27, 6))::DOUBLE AS fares,
    sum(tolls_amount::DECIMAL(27, 6))::DOUBLE AS tolls,
    coalesce(sum(tip_amount::DECIMAL(27, 6)) FILTER (by_card), 0)::DOUBLE AS card_tips,
    revenue / trips AS revenue_per_trip
FROM (
    SELECT *, date_trunc('month', pickup_date)::DATE AS pickup_month, payment_type_id = 1 AS by_card
    FROM clean_trips
)
GROUP BY CUBE (pickup_month, pickup_borough, payment_type_id)
HAVING trips > 0
