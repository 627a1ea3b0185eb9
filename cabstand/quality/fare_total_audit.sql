-- uses: clean_trips
WITH gaps AS (
    SELECT pickup_date, vendor_id, round(total_amount * 100)::BIGINT - list_sum([
        round(part * 100)::BIGINT FOR part IN [
            fare_amount, tip_amount, extra, mta_tax, tolls_amount, improvement_surcharge,
            congestion_surcharge, airport_fee, cbd_congestion_fee
        ]
    ]) AS gap
    FROM clean_trips
)
SELECT
    date_trunc('month', pickup_date)::DATE AS pickup_month, vendor_id, count(*) AS trips,
    count(*) FILTER (gap > 0) AS over_trips, count(*) FILTER (gap < 0) AS under_trips,
    sum(gap)::BIGINT AS net_gap_cents, max(abs(gap))::BIGINT AS max_gap_cents
FROM gaps
GROUP BY ALL
