SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount,
    count(*) AS row_count,
    count(DISTINCT struct_pack(
        passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, payment_type, extra,
        mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
        congestion_surcharge, airport_fee, cbd_congestion_fee
    )) AS versions,
    count(DISTINCT _loaded_at) AS loads
FROM raw_trips
GROUP BY ALL
HAVING row_count > 1
