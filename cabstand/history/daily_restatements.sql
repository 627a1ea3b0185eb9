-- uses: ranked_trips
WITH editions AS (
    SELECT *, false AS is_then FROM ranked_trips WHERE place = 1
    UNION ALL
    SELECT *, true FROM ranked_trips WHERE _loaded_at < '2025-06-01'
    QUALIFY place = min(place) OVER (PARTITION BY trip)
), compared AS (
    SELECT
        tpep_pickup_datetime::DATE AS pickup_date,
        borough AS pickup_borough,
        count(*) FILTER (is_then) AS trips_then,
        count(*) FILTER (NOT is_then) AS trips_now,
        sum(if(is_then, round(total_amount * 100), 0))::BIGINT AS cents_then,
        sum(if(is_then, 0, round(total_amount * 100)))::BIGINT AS cents_now
    FROM editions LEFT JOIN taxi_zones ON locationid = pulocationid
    GROUP BY ALL
)
SELECT * FROM compared
WHERE (trips_then <> trips_now OR cents_then <> cents_now)
    AND pickup_date IN (SELECT pickup_date FROM compared WHERE trips_then > 0)
