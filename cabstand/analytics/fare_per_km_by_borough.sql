-- uses: clean_trips
SELECT
    pickup_borough, distance_category,
    count(*) AS trips,
    avg(fare_per_km) AS mean_of_ratios,
    list_sort(list(fare_per_km))[(trips + 1) // 2] AS median_ratio,
    sum(fare_amount) / nullif(sum(trip_distance_km), 0) AS ratio_of_sums
FROM clean_trips
GROUP BY pickup_borough, distance_category
