SELECT raw_event_id AS event_id, timestamp, raw_service AS service, raw_event_type AS event_type,
    raw_latency_ms AS latency_ms, raw_status_code AS status_code, raw_user_id AS user_id,
    error_records, extracted_ts, drop_reason
FROM {{tagged_events}}
WHERE drop_reason IS NOT NULL
