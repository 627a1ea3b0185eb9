-- uses: clean_trips, required_values
SELECT
    vendor_id, pickup_datetime, dropoff_datetime,
    pickup_location_id, dropoff_location_id, fare_amount,
    column_name, _source_file
FROM clean_trips JOIN required_values ON trip = trip_id
WHERE value IS NULL
