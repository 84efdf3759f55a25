SELECT event_ts, service,
    coalesce(requests, 0) AS request_count,
    printf('%.2f', coalesce(latency, 0))::DOUBLE AS avg_latency_ms,
    coalesce(statuses, 0) AS status_count,
    printf('%.2f', coalesce(rate * 100, 0))::DOUBLE AS error_rate,
    stored_time
FROM {{stored_values}}
