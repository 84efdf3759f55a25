WITH input_events AS (SELECT * FROM {{valid_events}} WHERE event_ts <= extracted_ts)
SELECT service, event_ts, request_count, avg_latency_ms, status_count, error_rate
FROM {{metrics_by_minute}}
QUALIFY event_ts = max(event_ts) OVER (PARTITION BY service)
