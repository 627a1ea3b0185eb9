-- uses: clean_trips
SELECT
    vendor_id, pickup_datetime, dropoff_datetime,
    pickup_location_id, dropoff_location_id, fare_amount,
    trip_distance_km, trip_duration_minutes, speed_kmh, fare_per_km, tip_percentage
FROM clean_trips
