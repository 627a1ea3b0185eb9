-- uses: trip_times
WITH counts AS (
    SELECT pickup_month, pickup_hour, count(*) AS n FROM trip_times GROUP BY ALL
), elsewhere AS (
    SELECT months.pickup_month, usual_hour, ln(1 + coalesce(sum(n), 0)) AS weight
    FROM (SELECT DISTINCT pickup_month, unnest(range(24)) AS usual_hour FROM counts) months
    LEFT JOIN counts ON pickup_hour = usual_hour AND counts.pickup_month <> months.pickup_month
    GROUP BY ALL
), fits AS (
    SELECT
        pickup_month,
        ((pickup_hour - usual_hour + 35) % 24 - 11)::INTEGER AS hours_ahead,
        sum(n)::BIGINT AS trips,
        sum(n * weight) AS fit
    FROM counts JOIN elsewhere USING (pickup_month)
    GROUP BY ALL
), compared AS (
    SELECT pickup_month, trips, hours_ahead, round(
        fit - max(fit) FILTER (hours_ahead = 0) OVER (PARTITION BY pickup_month), 6
    ) AS evidence
    FROM fits
)
SELECT DISTINCT ON (pickup_month) *, evidence >= 10 AS is_violation
FROM compared
ORDER BY evidence DESC, abs(hours_ahead), hours_ahead DESC
