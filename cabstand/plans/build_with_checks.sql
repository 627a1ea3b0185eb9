-- uses: build_marts, quality_report
WITH ran AS (
    SELECT
        model, row_count,
        count(*) FILTER (failures > 0) AS failed_checks, sum(failures)::BIGINT AS failures
    FROM quality_report JOIN build_marts USING (model)
    WHERE model = 'clean_trips'
        OR NOT EXISTS (FROM quality_report WHERE model = 'clean_trips' AND failures > 0)
    GROUP BY model, row_count
)
SELECT
    model,
    CASE WHEN failures = 0 THEN 'passed' WHEN failures > 0 THEN 'failed' ELSE 'skipped' END
        AS status,
    ran.row_count, failed_checks, failures
FROM build_marts LEFT JOIN ran USING (model)
