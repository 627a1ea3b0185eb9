-- uses: clean_trips
SELECT
    date_trunc('month', pickup_datetime) AS pickup_month,
    nullif(count(*) FILTER (NOT is_weekend), 0) AS weekday_trips,
    nullif(count(*) FILTER (is_weekend), 0) AS weekend_trips,
    (weekday_trips <= weekend_trips) IS TRUE AS is_violation
FROM clean_trips
GROUP BY pickup_month
