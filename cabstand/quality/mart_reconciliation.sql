-- uses: daily_summary, hourly_patterns, zone_analysis
WITH found(source, trip_sum, passenger_sum) AS (
    SELECT 'daily_summary', sum(total_trips), sum(total_passengers) FROM daily_summary
    UNION ALL
    SELECT 'hourly_patterns', sum(total_trips), sum(total_passengers) FROM hourly_patterns
    UNION ALL
    SELECT 'zone_origins', sum(trips_as_origin), sum(passengers_as_origin) FROM zone_analysis
    UNION ALL
    SELECT 'zone_destinations', sum(trips_as_destination), sum(passengers_as_destination)
    FROM zone_analysis
)
SELECT
    source,
    coalesce(trip_sum, 0)::BIGINT AS trips,
    coalesce(passenger_sum, 0)::BIGINT AS passengers,
    all_trips - trips AS missing_trips,
    coalesce(all_passengers, 0)::BIGINT - passengers AS missing_passengers,
    missing_trips = 0 AND missing_passengers = 0 AS is_balanced
FROM found, (SELECT count(*) AS all_trips, sum(passenger_count) AS all_passengers FROM clean_trips)
