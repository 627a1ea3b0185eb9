-- uses: clean_trips
WITH levels AS (
    SELECT moment, sum(sum(step)) OVER (ORDER BY moment) AS under_way
    FROM (
        SELECT pickup_datetime, 1 FROM clean_trips
        UNION ALL SELECT dropoff_datetime, -1 FROM clean_trips
        UNION ALL SELECT date_trunc('day', dropoff_datetime), 0 FROM clean_trips
    ) steps(moment, step)
    GROUP BY moment
)
SELECT
    moment::DATE AS service_date,
    max(under_way)::BIGINT AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
WHERE under_way > 0
GROUP BY ALL
