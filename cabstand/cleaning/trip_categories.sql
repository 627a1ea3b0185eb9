-- uses: clean_trips
SELECT
    vendor_id, pickup_datetime, dropoff_datetime,
    pickup_location_id, dropoff_location_id, fare_amount,
    distance_category, duration_category, fare_category, tip_category, party_size, speed_category
FROM clean_trips
