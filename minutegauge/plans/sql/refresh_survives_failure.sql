WITH early AS (
    WITH event_lines AS (
        SELECT * FROM main.event_lines WHERE epoch_us(landed_at) < epoch_us(DATE '2024-02-29')
    )
    SELECT * FROM {{batch_refresh_parquet}}
), whole AS {{batch_refresh_parquet}},
strict_run AS (
    SELECT count(*) > 0 AS fails FROM {{line_records}} WHERE record IS NULL
), runs AS (
    SELECT 1 AS run_no, 'succeeded' AS status, * FROM early
    UNION ALL SELECT 2, 'failed', * FROM early WHERE (SELECT fails FROM strict_run)
    UNION ALL SELECT 2, 'succeeded', * FROM whole WHERE NOT (SELECT fails FROM strict_run)
    UNION ALL SELECT 3, 'succeeded', * FROM whole
)
SELECT run_no, status, raw_count, clean_count, raw_count - clean_count AS dropped_count,
    metric_count AS metrics_rows, clean_count AS served_requests
FROM runs
