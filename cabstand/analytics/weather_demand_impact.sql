-- uses: clean_trips, weather_readings, load_report
WITH readings AS (
    SELECT
        borough, observed_at,
        CASE WHEN snow_cm > 0 THEN 'snow' WHEN rain_mm > 0 THEN 'rain' ELSE 'dry' END AS weather,
        count(trip_id) AS demand
    FROM weather_readings
    LEFT JOIN clean_trips
        ON pickup_borough = borough AND date_trunc('hour', pickup_datetime) = observed_at
    WHERE rain_mm IS NOT NULL AND snow_cm IS NOT NULL
        AND date_trunc('month', observed_at)::DATE IN (SELECT file_month FROM load_report)
    GROUP BY ALL
), compared AS (
    SELECT *, avg(demand) FILTER (weather = 'dry') OVER (
        PARTITION BY borough, hour(observed_at), isodow(observed_at) > 5
    ) AS baseline
    FROM readings
)
SELECT
    borough, weather, count(*) AS hours, sum(demand)::BIGINT AS trips,
    sum(baseline) AS expected_trips, sum(demand) / nullif(sum(baseline), 0) AS lift
FROM compared
WHERE baseline IS NOT NULL
GROUP BY ALL
