-- uses: clean_trips
WITH counted AS (
    SELECT date_trunc('month', pickup_date)::DATE AS pickup_month, role, location_id, count(*) AS n
    FROM clean_trips
    UNPIVOT (location_id FOR role IN (pickup_location_id AS pickup, dropoff_location_id AS dropoff))
    GROUP BY ALL
)
SELECT
    pickup_month, role,
    (row_number() OVER (league ORDER BY n DESC, location_id))::INTEGER AS zone_rank,
    location_id, borough, zone, n AS trips, n / sum(n) OVER league AS share
FROM counted LEFT JOIN taxi_zones ON locationid = location_id
WINDOW league AS (PARTITION BY pickup_month, role)
QUALIFY zone_rank <= 10
