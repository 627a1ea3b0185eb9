-- uses: clean_trips
-- Clean trips with their amounts as whole billionths, so that sums and roundings are exact.
SELECT
    *,
    passenger_count * 1000000000::HUGEINT AS riders,
    trip_duration_minutes * 1000000000::HUGEINT AS mins,
    is_airport_trip::HUGEINT * 100 * 1000000000 AS airport_pct,
    (trip_distance_km::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT AS km,
    (speed_kmh::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT AS kmh,
    (fare_amount::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT AS fare,
    (fare_per_km::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT AS price,
    (if(payment_type_id = 1, tip_amount, NULL)::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT
        AS card_tip,
    (tip_percentage::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT AS tip_pct,
    (total_amount::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT AS billed
FROM clean_trips
