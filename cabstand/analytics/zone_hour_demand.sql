-- uses: clean_trips
WITH hourly AS (
    SELECT
        location_id, date_trunc('hour', moment) AS hour_start,
        count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
    FROM (
        SELECT pickup_location_id, pickup_datetime, true FROM clean_trips
        UNION ALL SELECT dropoff_location_id, dropoff_datetime, false FROM clean_trips
    ) ends(location_id, moment, is_pickup)
    WHERE location_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    coalesce(yesterday.pickups, 0) AS pickups_day_before,
    coalesce(last_week.pickups, 0) AS pickups_week_before,
    (sum(this.dropoffs - this.pickups) OVER (
        PARTITION BY this.location_id, this.hour_start::DATE ORDER BY this.hour_start
    ))::BIGINT AS surplus_today
FROM hourly this
LEFT JOIN hourly yesterday
    ON yesterday.location_id = this.location_id
    AND yesterday.hour_start = this.hour_start - INTERVAL 24 HOUR
LEFT JOIN hourly last_week
    ON last_week.location_id = this.location_id
    AND last_week.hour_start = this.hour_start - INTERVAL 168 HOUR
