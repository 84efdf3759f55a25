SELECT raw_event_id, raw_service, raw_event_type, event_id, service, event_type
FROM {{tagged_events}}
