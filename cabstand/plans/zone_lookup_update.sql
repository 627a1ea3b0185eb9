-- uses: load_zone_lookup, clean_trips
WITH changes AS (
    SELECT
        locationid,
        CASE
            WHEN was.locationid IS NULL THEN 'added'
            WHEN now.locationid IS NULL THEN 'removed'
            WHEN was IS DISTINCT FROM now THEN 'changed'
        END AS change,
        was.borough AS old_borough, was.zone AS old_zone, was.service_zone AS old_service_zone,
        now.borough AS new_borough, now.zone AS new_zone, now.service_zone AS new_service_zone
    FROM taxi_zones was FULL JOIN load_zone_lookup now USING (locationid)
)
SELECT
    *,
    (SELECT count(*) FROM clean_trips WHERE pickup_location_id = locationid) AS pickups,
    (SELECT count(*) FROM clean_trips WHERE dropoff_location_id = locationid) AS dropoffs
FROM changes
WHERE change IS NOT NULL
