-- uses: clean_trips
SELECT
    role, location_id, count(*) AS trips,
    min(pickup_date) AS first_date, max(pickup_date) AS last_date
FROM clean_trips
UNPIVOT (location_id FOR role IN (pickup_location_id AS pickup, dropoff_location_id AS dropoff))
WHERE location_id NOT IN (SELECT locationid FROM taxi_zones)
GROUP BY ALL
