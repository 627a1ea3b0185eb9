-- uses: clean_trips
SELECT
    date_trunc('month', pickup_date)::DATE AS pickup_month, pickup_borough,
    count(*) AS trips,
    count(*) FILTER (payment_type_id = 1) AS card_trips,
    avg(tip_percentage) AS card_tip_pct,
    avg(sign(pct) * floor(abs(pct) * 100 + 0.5) / 100) AS naive_tip_pct
FROM (
    SELECT *, if(fare_amount = 0, tip_amount * 0, tip_amount / fare_amount * 100) AS pct
    FROM clean_trips
)
GROUP BY ALL
