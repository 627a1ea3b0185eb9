-- uses: daily_summary, hourly_patterns, zone_analysis
SELECT model, kind, row_count, coalesce(trips, 0)::BIGINT AS trips, coalesce(revenue, 0) AS revenue
FROM (
    SELECT 'clean_trips', 'view', count(*), count(*), sum(total_amount) FROM clean_trips
    UNION ALL
    SELECT 'daily_summary', 'table', count(*), sum(total_trips), sum(total_revenue)
    FROM daily_summary
    UNION ALL
    SELECT 'hourly_patterns', 'table', count(*), sum(total_trips), sum(total_revenue)
    FROM hourly_patterns
    UNION ALL
    SELECT 'zone_analysis', 'table', count(*), sum(trips_as_origin), sum(total_revenue_as_origin)
    FROM zone_analysis
) built(model, kind, row_count, trips, revenue)
