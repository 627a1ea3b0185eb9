-- uses: daily_summary
WITH monthly AS (
    SELECT
        pickup_month::DATE AS pickup_month, pickup_borough, count(*) AS active_days,
        sum(total_trips)::BIGINT AS total_trips, sum(total_revenue) AS total_revenue,
        avg(avg_tip_pct_card) AS mean_daily_tip_pct
    FROM daily_summary
    GROUP BY ALL
)
SELECT
    this.*,
    this.total_trips / sum(this.total_trips) OVER (PARTITION BY this.pickup_month) AS trip_share,
    this.total_trips / last_month.total_trips AS month_ratio,
    this.total_trips / last_year.total_trips AS year_ratio
FROM monthly this
LEFT JOIN monthly last_month
    ON last_month.pickup_borough IS NOT DISTINCT FROM this.pickup_borough
    AND last_month.pickup_month = this.pickup_month - INTERVAL 1 MONTH
LEFT JOIN monthly last_year
    ON last_year.pickup_borough IS NOT DISTINCT FROM this.pickup_borough
    AND last_year.pickup_month = this.pickup_month - INTERVAL 12 MONTH
