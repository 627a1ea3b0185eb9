-- uses: clean_trips
WITH RECURSIVE direct AS (
    SELECT
        pickup_location_id AS origin_id, dropoff_location_id AS destination_id,
        list_sort(list(trip_duration_minutes))[(count(*) + 1) // 2] AS direct_minutes
    FROM clean_trips
    WHERE pickup_location_id <> dropoff_location_id
    GROUP BY ALL
    HAVING count(*) >= 3
), best(origin_id, destination_id, cost) USING KEY (origin_id, destination_id) AS (
    SELECT origin_id, destination_id, [direct_minutes, 1] FROM direct
    UNION
    SELECT
        best.origin_id, leg.destination_id,
        min([best.cost[1] + leg.direct_minutes, best.cost[2] + 1]) AS extended
    FROM best
    JOIN direct leg ON leg.origin_id = best.destination_id AND leg.destination_id <> best.origin_id
    LEFT JOIN recurring.best known
        ON known.origin_id = best.origin_id AND known.destination_id = leg.destination_id
    GROUP BY best.origin_id, leg.destination_id
    HAVING (extended < min(known.cost)) IS NOT FALSE
)
SELECT origin_id, destination_id, cost[1] AS minutes, cost[2]::INTEGER AS legs, direct_minutes
FROM best LEFT JOIN direct USING (origin_id, destination_id)
