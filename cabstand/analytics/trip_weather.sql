-- uses: clean_trips, weather_readings
WITH matched AS (
    SELECT trip_id, observed_at, temperature_c, rain_mm, snow_cm
    FROM clean_trips
    ASOF JOIN weather_readings ON pickup_borough = borough AND pickup_datetime >= observed_at
    WHERE pickup_datetime <= observed_at + INTERVAL 3 HOUR
)
SELECT
    vendor_id, pickup_datetime, dropoff_datetime,
    pickup_location_id, dropoff_location_id, fare_amount,
    pickup_borough, observed_at, temperature_c, rain_mm, snow_cm
FROM clean_trips LEFT JOIN matched USING (trip_id)
