SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount,
    total_amount, payment_type, _source_file
FROM raw_trips
WHERE least(fare_amount, total_amount) < 0
