SELECT
    row_number() OVER (
        ORDER BY stored_time NULLS LAST, service NULLS LAST, event_ts NULLS LAST,
            request_count, avg_latency_ms, status_count, error_rate
    ) AS position,
    * EXCLUDE (stored_time)
FROM {{displayed_metrics}}
