-- uses: clean_trips
SELECT
    airport_id, direction, other_borough, time_of_day,
    count(*) AS trips, sum(passenger_count)::BIGINT AS passengers, sum(total_amount) AS revenue,
    sum(airport_fee) AS airport_fees, avg(trip_duration_minutes) AS avg_duration_min
FROM (
    SELECT pickup_location_id, 'from', dropoff_borough, *
    FROM clean_trips WHERE pickup_service_zone = 'Airports'
    UNION ALL
    SELECT dropoff_location_id, 'to', pickup_borough, *
    FROM clean_trips WHERE dropoff_service_zone = 'Airports'
) visits(airport_id, direction, other_borough)
GROUP BY ALL
