WITH input_events AS {{dedup_events}}, delivered AS (
    SELECT event_ts, service, count(*) AS copies FROM {{valid_events}} GROUP BY ALL
)
SELECT event_ts, service,
    coalesce(kept.request_count, 0) AS request_count,
    avg_latency_ms,
    coalesce(status_count, 0) AS status_count,
    error_rate,
    copies - coalesce(kept.request_count, 0) AS removed_copies
FROM delivered LEFT JOIN {{metrics_by_minute}} AS kept USING (event_ts, service)
