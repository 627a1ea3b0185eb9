SELECT *, count(*) AS row_count
FROM (
    SELECT 'payment_type' AS column_name, payment_type::DOUBLE AS bad_number, NULL AS bad_text
    FROM raw_trips WHERE payment_type NOT BETWEEN 1 AND 6
    UNION ALL
    SELECT 'ratecodeid', ratecodeid, NULL FROM raw_trips WHERE ratecodeid NOT IN (1, 2, 3, 4, 5, 6)
    UNION ALL
    SELECT 'store_and_fwd_flag', NULL, store_and_fwd_flag
    FROM raw_trips WHERE store_and_fwd_flag NOT IN ('Y', 'N')
)
GROUP BY column_name, bad_number, bad_text
