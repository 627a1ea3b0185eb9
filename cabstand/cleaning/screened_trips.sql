-- Every raw row with the names of the validity rules that it breaks.
SELECT *, concat_ws(',',
    if(tpep_pickup_datetime BETWEEN '2024-01-01' AND '2025-12-31', NULL, 'period'),
    if(tpep_dropoff_datetime > tpep_pickup_datetime, NULL, 'ordering'),
    if(trip_distance > 0 AND NOT isnan(trip_distance), NULL, 'distance'),
    if(trip_distance * 1.60934::DOUBLE <= 35, NULL, 'distance_cap'),
    if(date_trunc('minute', tpep_dropoff_datetime)
        <= date_trunc('minute', tpep_pickup_datetime) + INTERVAL 75 MINUTE, NULL, 'duration_cap'),
    if(fare_amount >= 0 AND NOT isnan(fare_amount), NULL, 'fare'),
    if(total_amount >= 0 AND NOT isnan(total_amount), NULL, 'total'),
    if(payment_type BETWEEN 1 AND 6, NULL, 'payment')
) AS failed_rules
FROM raw_trips
