SELECT event_id, timestamp, service, event_type, latency_ms, status_code, user_id, event_ts
FROM {{valid_events}}
