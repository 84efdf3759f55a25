WITH earlier AS (
    WITH input_events AS {{dedup_events}} SELECT * FROM {{metrics_by_minute}}
), later AS (
    WITH input_events AS {{backfill_upsert_events}} SELECT * FROM {{metrics_by_minute}}
)
SELECT event_ts, service,
    CASE
        WHEN earlier.request_count IS NULL THEN 'inserted'
        WHEN later.request_count IS NULL THEN 'deleted'
        ELSE 'updated'
    END AS change_type,
    later.request_count, later.avg_latency_ms, later.status_count, later.error_rate,
    earlier.request_count AS old_request_count
FROM earlier FULL JOIN later USING (event_ts, service)
WHERE earlier.request_count IS DISTINCT FROM later.request_count
    OR earlier.avg_latency_ms IS DISTINCT FROM later.avg_latency_ms
    OR earlier.status_count IS DISTINCT FROM later.status_count
    OR earlier.error_rate IS DISTINCT FROM later.error_rate
