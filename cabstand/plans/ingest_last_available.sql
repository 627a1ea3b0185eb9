-- uses: ingest_backfill, latest_available_month
SELECT
    file_month, file_name, status, rows_added,
    rows_added + (SELECT count(*) FROM raw_trips) AS table_rows
FROM ingest_backfill JOIN latest_available_month USING (file_month)
WHERE run_at = '2026-02-15 06:00:00'
