SELECT event_id, timestamp, service, event_type, latency_ms, status_code, user_id, event_ts,
    extracted_ts
FROM {{valid_events}}
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY extracted_ts, timestamp, service, event_type, latency_ms, status_code, user_id
)
