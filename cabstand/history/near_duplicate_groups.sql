-- uses: clean_trips
WITH RECURSIVE links AS (
    SELECT a.trip_id AS trip, b.trip_id AS other
    FROM clean_trips a
    JOIN clean_trips b
        ON a.fare_amount = b.fare_amount
        AND a.vendor_id IS NOT DISTINCT FROM b.vendor_id
        AND a.pickup_location_id IS NOT DISTINCT FROM b.pickup_location_id
        AND a.dropoff_location_id IS NOT DISTINCT FROM b.dropoff_location_id
    WHERE a.trip_id <> b.trip_id
        AND abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 10000000
        AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 10000000
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.trip, links.other FROM reached JOIN links ON links.trip = reached.other
), grouped AS (
    SELECT
        trip AS trip_id,
        min(pickup_datetime) AS first_pickup,
        first(dropoff_datetime ORDER BY pickup_datetime, dropoff_datetime) AS first_dropoff,
        count(*) AS group_size
    FROM reached JOIN clean_trips ON clean_trips.trip_id = other
    GROUP BY trip
)
SELECT
    vendor_id, pickup_datetime, dropoff_datetime,
    pickup_location_id, dropoff_location_id, fare_amount,
    first_pickup, first_dropoff, group_size,
    pickup_datetime = first_pickup AND dropoff_datetime = first_dropoff AS is_first
FROM clean_trips JOIN grouped USING (trip_id)
