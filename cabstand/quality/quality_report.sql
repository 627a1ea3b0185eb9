-- uses: zone_analysis, check_rush_hour_busier, check_busiest_borough
-- uses: check_weekday_exceeds_weekend, check_card_tip_floor
WITH on_clean AS (
    SELECT
        count(*) - count(COLUMNS(
            '^(trip_id|vendor_id|.*_location_id|payment_type_id|.*_datetime|pickup_date)$'
        )) AS 'not_null_\0',
        count(*) - count(COLUMNS(
            '^(trip_distance_km|trip_duration_minutes|(fare|total)_amount|_loaded_at|_source_file)$'
        )) AS 'not_null_\0',
        (SELECT count(*) FROM (SELECT trip_id FROM clean_trips GROUP BY ALL HAVING count(*) > 1))
            AS unique_trip_id,
        count(DISTINCT payment_type_id) FILTER (payment_type_id NOT BETWEEN 1 AND 6)
            AS accepted_payment_type,
        count(*) FILTER (least(fare_amount, total_amount) < 0) AS no_negative_amounts
    FROM clean_trips
), on_daily AS (
    SELECT
        count(*) - count(COLUMNS('^(pickup_(month|date|day_of_week)|is_weekend|total_trips)$'))
            AS 'not_null_\0',
        (SELECT count(*) FROM (
            SELECT pickup_date, pickup_borough FROM daily_summary GROUP BY ALL HAVING count(*) > 1
        )) AS unique_date_borough,
        (SELECT count(*) FROM check_busiest_borough WHERE is_violation) AS check_busiest_borough,
        (SELECT count(*) FROM check_weekday_exceeds_weekend WHERE is_violation)
            AS check_weekday_exceeds_weekend,
        (SELECT count(*) FROM check_card_tip_floor WHERE is_violation) AS check_card_tip_floor
    FROM daily_summary
), on_hourly AS (
    SELECT
        count(*) - count(COLUMNS('^(pickup_(month|hour)|is_weekend|total_trips)$'))
            AS 'not_null_\0',
        (SELECT count(*) FROM check_rush_hour_busier WHERE is_violation) AS check_rush_hour_busier
    FROM hourly_patterns
), on_zones AS (
    SELECT
        count(*) - count(COLUMNS('^(location_id|trips_as_origin)$')) AS 'not_null_\0',
        (SELECT count(*) FROM (
            SELECT location_id FROM zone_analysis GROUP BY ALL HAVING count(*) > 1
        )) AS unique_location_id,
        count(*) FILTER (total_zone_activity < trips_as_origin) AS zone_activity_coherent
    FROM zone_analysis
)
SELECT model, name AS check_name, value AS failures, if(value = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'clean_trips' AS model, * FROM (UNPIVOT on_clean ON COLUMNS(*))
    UNION ALL SELECT 'daily_summary', * FROM (UNPIVOT on_daily ON COLUMNS(*))
    UNION ALL SELECT 'hourly_patterns', * FROM (UNPIVOT on_hourly ON COLUMNS(*))
    UNION ALL SELECT 'zone_analysis', * FROM (UNPIVOT on_zones ON COLUMNS(*))
)
