-- uses: clean_trips
-- One row per clean trip and required column, with the value as text.
SELECT * FROM (SELECT trip_id AS trip, COLUMNS(*)::VARCHAR FROM clean_trips)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    trip_id, vendor_id, pickup_location_id, dropoff_location_id, payment_type_id, pickup_datetime,
    dropoff_datetime, pickup_date, trip_distance_km, trip_duration_minutes, fare_amount,
    total_amount, _loaded_at, _source_file
))
