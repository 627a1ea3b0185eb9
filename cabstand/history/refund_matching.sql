-- uses: latest_trips
WITH refunds AS (
    SELECT
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        fare_amount, count(*) AS refund_rows, min(total_amount) AS refund_total
    FROM raw_trips
    WHERE fare_amount < 0 AND total_amount < 0
    GROUP BY ALL
)
SELECT
    refund.*,
    charge.total_amount AS charge_total,
    CASE
        WHEN charge_total IS NULL THEN 'unmatched'
        WHEN charge_total = -refund_total THEN 'full'
        ELSE 'different'
    END AS status
FROM refunds refund
LEFT JOIN latest_trips charge
    ON charge.fare_amount = -refund.fare_amount
    AND charge.tpep_pickup_datetime = refund.tpep_pickup_datetime
    AND charge.tpep_dropoff_datetime = refund.tpep_dropoff_datetime
    AND charge.vendorid IS NOT DISTINCT FROM refund.vendorid
    AND charge.pulocationid IS NOT DISTINCT FROM refund.pulocationid
    AND charge.dolocationid IS NOT DISTINCT FROM refund.dolocationid
