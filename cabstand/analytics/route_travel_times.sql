-- uses: clean_trips
SELECT
    * EXCLUDE (sorted),
    len(sorted) AS trips,
    sorted[(50 * trips + 99) // 100] AS p50_minutes,
    sorted[(90 * trips + 99) // 100] AS p90_minutes,
    sorted[(99 * trips + 99) // 100] AS p99_minutes,
    list_avg(sorted) AS avg_minutes
FROM (
    SELECT
        pickup_location_id, dropoff_location_id, is_rush_hour,
        list_sort(list(trip_duration_minutes)) AS sorted
    FROM clean_trips
    WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    GROUP BY ALL
)
