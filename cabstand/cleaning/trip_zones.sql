-- uses: clean_trips
SELECT
    vendor_id, pickup_datetime, dropoff_datetime,
    pickup_location_id, dropoff_location_id, fare_amount,
    pickup_borough, pickup_zone, pickup_service_zone,
    dropoff_borough, dropoff_zone, dropoff_service_zone, is_airport_trip
FROM clean_trips
