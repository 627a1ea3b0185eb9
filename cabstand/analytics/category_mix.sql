-- uses: clean_trips
WITH counted AS (
    SELECT
        date_trunc('month', pickup_date)::DATE AS pickup_month, dimension, label, count(*) AS trips
    FROM clean_trips
    UNPIVOT (label FOR dimension IN (COLUMNS('_category$'), party_size))
    GROUP BY ALL
)
SELECT
    *,
    trips / sum(trips) OVER (PARTITION BY pickup_month, dimension) AS share,
    sum(trips) OVER (PARTITION BY dimension, label) / sum(trips) OVER (PARTITION BY dimension)
        AS overall_share
FROM counted
