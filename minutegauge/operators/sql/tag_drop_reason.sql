SELECT raw_event_id AS event_id, raw_service AS service, raw_event_type AS event_type, timestamp,
    drop_reason
FROM {{tagged_events}}
