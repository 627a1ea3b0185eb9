-- uses: clean_trips
WITH counted AS (
    SELECT
        *,
        count(DISTINCT pickup_date) OVER (PARTITION BY pickup_day_of_week) AS dates,
        count(*) OVER (PARTITION BY pickup_borough, pickup_day_of_week, pickup_hour) AS in_hour
    FROM clean_trips
)
SELECT
    pickup_borough, pickup_day_of_week,
    count(*) AS trips, max(dates) AS service_days, count(*) / max(dates) AS trips_per_day,
    avg(trip_distance_km) AS avg_distance_km, avg(is_airport_trip::INTEGER) AS airport_share,
    first(pickup_hour ORDER BY in_hour DESC, pickup_hour) AS peak_hour
FROM counted
GROUP BY ALL
