SELECT event_ts::DATE AS event_date, service,
    row_number() OVER (
        PARTITION BY event_ts::DATE, service
        ORDER BY latency_ms DESC, event_time, event_id, status_code, user_id
    )::INT AS place,
    event_id, event_time, latency_ms, status_code, user_id
FROM {{valid_events}}
WHERE latency_ms IS NOT NULL
QUALIFY place <= 10
