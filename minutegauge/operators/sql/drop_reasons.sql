SELECT unnest(['missing_event_id', 'missing_service', 'missing_event_type', 'invalid_timestamp'])
    AS error_type
