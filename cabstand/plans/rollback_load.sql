-- uses: ranked_trips
WITH remaining AS (
    SELECT * FROM ranked_trips WHERE _loaded_at < (SELECT max(_loaded_at) FROM raw_trips)
    QUALIFY place = min(place) OVER (PARTITION BY trip)
)
SELECT
    unnest(undone.trip),
    if(remaining.place IS NULL, 'deleted', 'restored') AS action,
    undone.total_amount AS removed_total,
    remaining.total_amount AS restored_total,
    remaining._loaded_at AS restored_loaded_at,
    remaining._source_file AS restored_source_file
FROM ranked_trips undone LEFT JOIN remaining ON remaining.trip IS NOT DISTINCT FROM undone.trip
WHERE undone.place = 1 AND undone._loaded_at = (SELECT max(_loaded_at) FROM raw_trips)
