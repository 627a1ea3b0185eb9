-- uses: clean_trips
SELECT
    vendor_id, pickup_datetime, dropoff_datetime,
    pickup_location_id, dropoff_location_id, fare_amount,
    pickup_date, date_trunc('month', pickup_date)::DATE AS pickup_month, pickup_hour,
    pickup_day_of_week, is_weekend, is_rush_hour, time_of_day
FROM clean_trips
