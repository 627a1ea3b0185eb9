-- uses: exact_trips
WITH departures AS (
    SELECT
        pickup_location_id AS location_id,
        any_value(pickup_borough) AS borough,
        any_value(pickup_zone) AS zone,
        any_value(pickup_service_zone) AS service_zone,
        count(*) AS trips_as_origin,
        sum(passenger_count)::BIGINT AS passengers_as_origin,
        round(sum(km) // count(*), -7) / 1e9 AS avg_trip_distance_km,
        round(sum(mins) // count(*), -8) / 1e9 AS avg_trip_duration_min,
        round(sum(fare) // count(*), -7) / 1e9 AS avg_fare,
        round(sum(fare) * 1000000000 // nullif(sum(km), 0), -7) / 1e9 AS avg_fare_per_km,
        round(sum(billed), -7) / 1e9 AS total_revenue_as_origin,
        count(*) FILTER (is_airport_trip) AS airport_trips,
        round(sum(tip_pct) // count(tip_pct), -7) / 1e9 AS avg_tip_pct_card
    FROM exact_trips
    GROUP BY location_id
    HAVING location_id IS NOT NULL
)
SELECT *, trips_as_origin + trips_as_destination AS total_zone_activity
FROM departures, LATERAL (
    SELECT
        count(*) AS trips_as_destination,
        coalesce(sum(passenger_count), 0)::BIGINT AS passengers_as_destination,
        round(coalesce(sum(billed), 0), -7) / 1e9 AS total_revenue_as_destination
    FROM exact_trips
    WHERE dropoff_location_id = location_id
)
