SELECT minutes.event_ts, minutes.service,
    count(*) AS request_count,
    avg(latency_ms) AS avg_latency_ms,
    count(status_code) AS status_count,
    avg(is_error::INT) AS error_rate
FROM {{minute_totals}} AS minutes JOIN {{valid_events}} AS recent
    ON recent.service = minutes.service
    AND recent.event_ts BETWEEN minutes.event_ts - INTERVAL 14 MINUTE AND minutes.event_ts
GROUP BY ALL
