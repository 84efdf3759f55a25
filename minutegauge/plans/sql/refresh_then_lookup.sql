SELECT event_ts, service, request_count,
    printf('%.2f', coalesce(avg_latency_ms, 0))::DOUBLE AS avg_latency_ms,
    status_count,
    printf('%.2f', coalesce(error_rate * 100, 0))::DOUBLE AS error_rate
FROM {{metrics_csv_sink}}
WHERE event_ts >= '2024-02-28 12:00:00'
