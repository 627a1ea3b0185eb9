-- uses: screened_trips, load_report
SELECT
    file_month,
    date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
    date_diff('month', pickup_month, file_month)::INTEGER AS months_late,
    count(*) AS row_count,
    count(*) FILTER (failed_rules = '') AS valid_rows,
    count(DISTINCT tpep_pickup_datetime::DATE) FILTER (failed_rules = '') AS valid_dates
FROM screened_trips JOIN load_report USING (_source_file)
GROUP BY file_month, pickup_month
