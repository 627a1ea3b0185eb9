-- uses: daily_summary
SELECT
    this.pickup_date, this.pickup_borough, this.total_trips,
    sum(past.total_trips) FILTER (this.pickup_date - past.pickup_date < 7) / 7 AS avg_trips_7d,
    sum(past.total_trips) FILTER (this.pickup_date - past.pickup_date < 28) / 28 AS avg_trips_28d,
    max(past.total_trips) FILTER (this.pickup_date - past.pickup_date = 364) AS trips_year_before,
    sum(past.total_revenue) FILTER (past.pickup_month = this.pickup_month) AS revenue_month_to_date
FROM daily_summary this
JOIN daily_summary past
    ON past.pickup_borough IS NOT DISTINCT FROM this.pickup_borough
    AND past.pickup_date <= this.pickup_date
GROUP BY ALL
