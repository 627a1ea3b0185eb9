-- uses: clean_trips
WITH routes AS (
    SELECT
        pickup_location_id, dropoff_location_id, count(*) AS route_trips,
        list_sort(list(fare_amount))[(route_trips + 1) // 2] AS median_fare
    FROM clean_trips
    GROUP BY pickup_location_id, dropoff_location_id
)
SELECT
    vendor_id, pickup_datetime, dropoff_datetime,
    pickup_location_id, dropoff_location_id, fare_amount,
    route_trips, median_fare, fare_amount / median_fare AS fare_ratio
FROM clean_trips JOIN routes USING (pickup_location_id, dropoff_location_id)
WHERE route_trips >= 5 AND median_fare > 0 AND fare_amount > 2 * median_fare
