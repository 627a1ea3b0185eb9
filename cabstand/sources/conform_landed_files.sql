SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra,
    mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
    airport_fee, cbd_congestion_fee,
    TIMESTAMP '2026-02-15 06:00:00' AS _loaded_at,
    'yellow_tripdata_' || delivered || '.parquet' AS _source_file
FROM (
    SELECT *, '2024-08' AS delivered FROM landed_2024_08
    UNION ALL BY NAME SELECT *, '2025-11' AS delivered FROM landed_2025_11
    UNION ALL BY NAME SELECT *, '2025-12' AS delivered FROM landed_2025_12
)
