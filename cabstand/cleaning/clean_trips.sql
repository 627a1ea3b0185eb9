-- uses: latest_trips
WITH unrounded AS (
    SELECT
        * EXCLUDE (passenger_count) RENAME (
            vendorid AS vendor_id, payment_type AS payment_type_id,
            pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
            tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime
        ),
        coalesce(TRY_CAST(round(passenger_count) AS INTEGER), 0) AS riders,
        hour(tpep_pickup_datetime)::INTEGER AS hour_of_day,
        date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS mins,
        trip_distance * 1.60934::DOUBLE AS raw_km,
        if(mins = 0, 0, raw_km / (mins / 60)) AS raw_kmh,
        fare_amount / raw_km AS raw_price,
        CASE WHEN payment_type = 1 AND tip_amount IS NOT NULL
            THEN if(fare_amount = 0, 0, tip_amount / fare_amount * 100) END AS raw_pct
    FROM latest_trips
), measured AS (
    SELECT *, sign(COLUMNS('raw_(.*)')) * floor(abs(COLUMNS('raw_(.*)')) * 100 + 0.5) / 100 AS '\1'
    FROM unrounded
)
SELECT
    md5(concat(
        vendor_id, '|', epoch_us(pickup_datetime), '|', epoch_us(dropoff_datetime), '|',
        pickup_location_id, '|', dropoff_location_id, '|', abs(fare_amount)
    )) AS trip_id,
    vendor_id, pickup_location_id, dropoff_location_id,
    TRY_CAST(round(ratecodeid) AS INTEGER) AS rate_code_id,
    payment_type_id, pickup_datetime, dropoff_datetime,
    pickup_datetime::DATE AS pickup_date,
    hour_of_day AS pickup_hour,
    dayofweek(pickup_datetime)::INTEGER AS pickup_day_of_week,
    isodow(pickup_datetime) > 5 AS is_weekend,
    hour_of_day IN (7, 8, 9, 16, 17, 18, 19) AS is_rush_hour,
    -- A label's position in its list is one more than the number of upper bounds exceeded.
    ['Night (21-1)', 'Late night (1-5)', 'Early morning (5-8)', 'Morning (8-12)',
        'Afternoon (12-17)', 'Evening (17-21)', 'Night (21-1)']
        [1 + len([b FOR b IN [0, 4, 7, 11, 16, 20] IF hour_of_day > b])] AS time_of_day,
    riders AS passenger_count, km AS trip_distance_km, mins AS trip_duration_minutes,
    kmh AS speed_kmh, fare_amount,
    coalesce(extra, 0) AS extra, coalesce(mta_tax, 0) AS mta_tax, tip_amount,
    coalesce(tolls_amount, 0) AS tolls_amount,
    coalesce(improvement_surcharge, 0) AS improvement_surcharge,
    coalesce(congestion_surcharge, 0) AS congestion_surcharge,
    coalesce(airport_fee, 0) AS airport_fee, coalesce(cbd_congestion_fee, 0) AS cbd_congestion_fee,
    total_amount, price AS fare_per_km, pct AS tip_percentage, store_and_fwd_flag,
    origin.borough AS pickup_borough, origin.zone AS pickup_zone,
    origin.service_zone AS pickup_service_zone,
    destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
    destination.service_zone AS dropoff_service_zone,
    list_contains([origin.service_zone, destination.service_zone], 'Airports') AS is_airport_trip,
    _loaded_at, _source_file,
    ['0-1 km', '1-5 km', '5-10 km', '10-20 km', '20+ km']
        [1 + len([b FOR b IN [1, 5, 10, 20] IF km > b])] AS distance_category,
    ['0-5 min', '5-15 min', '15-30 min', '30-60 min', '60+ min']
        [1 + len([b FOR b IN [5, 15, 30, 60] IF mins > b])] AS duration_category,
    ['$0-10', '$10-25', '$25-50', '$50-100', '$100+']
        [1 + len([b FOR b IN [10, 25, 50, 100] IF fare_amount > b])] AS fare_category,
    CASE WHEN payment_type_id = 1 THEN if(
        pct <> 0,
        ['Low (1-10%)', 'Standard (10-20%)', 'Generous (20%+)']
            [1 + len([b FOR b IN [10, 20] IF pct > b])],
        'No tip'
    ) END AS tip_category,
    ['Unknown', 'Solo', 'Pair', 'Small group (3-4)', 'Large group (5+)']
        [1 + len([b FOR b IN [0, 1, 2, 4] IF riders > b])] AS party_size,
    ['Crawl (0-10)', 'Slow (10-20)', 'Normal (20-40)', 'Fast (40+)']
        [1 + len([b FOR b IN [10, 20, 40] IF kmh > b])] AS speed_category
FROM measured
LEFT JOIN taxi_zones origin ON origin.locationid = pickup_location_id
LEFT JOIN taxi_zones destination ON destination.locationid = dropoff_location_id
