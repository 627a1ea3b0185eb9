-- uses: ranked_trips
WITH per_load AS (
    SELECT *, struct_pack(
        passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, payment_type, extra,
        mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
        congestion_surcharge, airport_fee, cbd_congestion_fee
    ) AS details
    FROM ranked_trips
    QUALIFY place = min(place) OVER (PARTITION BY trip, _loaded_at)
)
SELECT
    trip.*,
    _loaded_at AS valid_from,
    lead(_loaded_at) OVER loads AS valid_to,
    (row_number() OVER loads)::INTEGER AS version,
    version > 1 AND details IS DISTINCT FROM lag(details) OVER loads AS is_changed,
    tip_amount, total_amount, payment_type, _source_file
FROM per_load
WINDOW loads AS (PARTITION BY trip ORDER BY _loaded_at)
