-- uses: clean_trips
SELECT
    pickup_month,
    max(trips) FILTER (pickup_borough = 'Manhattan') AS manhattan_trips,
    max(trips) FILTER (pickup_borough <> 'Manhattan') AS max_other_borough_trips,
    manhattan_trips <= max_other_borough_trips AS is_violation
FROM (
    SELECT date_trunc('month', pickup_datetime) AS pickup_month, pickup_borough, count(*) AS trips
    FROM clean_trips
    GROUP BY ALL
)
GROUP BY pickup_month
HAVING is_violation IS NOT NULL
