-- uses: valid_trips
-- Every valid row with its trip key as one value, and its place among that trip's rows.
SELECT
    *,
    struct_pack(
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
        pulocationid, dolocationid, fare_amount
    ) AS trip,
    row_number() OVER (
        PARTITION BY trip
        ORDER BY _loaded_at DESC, _source_file DESC, passenger_count DESC, trip_distance DESC,
            ratecodeid DESC, store_and_fwd_flag DESC, payment_type DESC, extra DESC, mta_tax DESC,
            tip_amount DESC, tolls_amount DESC, improvement_surcharge DESC, total_amount DESC,
            congestion_surcharge DESC, airport_fee DESC, cbd_congestion_fee DESC
    ) AS place
FROM valid_trips
