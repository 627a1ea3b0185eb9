-- uses: clean_trips
WITH flows AS (
    SELECT
        pickup_location_id, dropoff_location_id, pickup_borough, dropoff_borough,
        count(*) AS trips, sum(passenger_count)::BIGINT AS passengers,
        sum(total_amount) AS revenue, avg(trip_distance_km) AS avg_distance_km
    FROM clean_trips
    WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    there.*,
    there.trips / sum(there.trips) OVER (PARTITION BY there.pickup_location_id) AS origin_share,
    coalesce(back.trips, 0) AS reverse_trips
FROM flows there
LEFT JOIN flows back
    ON back.pickup_location_id = there.dropoff_location_id
    AND back.dropoff_location_id = there.pickup_location_id
