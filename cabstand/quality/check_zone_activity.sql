-- uses: zone_analysis
SELECT
    location_id, trips_as_origin, trips_as_destination, total_zone_activity,
    total_zone_activity < trips_as_origin AS is_violation
FROM zone_analysis
