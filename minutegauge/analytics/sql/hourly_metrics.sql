SELECT date_trunc('hour', event_ts) AS hour_start, service,
    count(*) AS request_count,
    avg(latency_ms) AS avg_latency_ms,
    count(status_code) AS status_count,
    avg(is_error::INT) AS error_rate
FROM {{valid_events}}
GROUP BY ALL
