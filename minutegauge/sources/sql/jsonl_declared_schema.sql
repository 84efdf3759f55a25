SELECT
    record ->> 'event_id' AS event_id,
    record ->> 'timestamp' AS timestamp,
    record ->> 'service' AS service,
    record ->> 'event_type' AS event_type,
    record ->> 'latency_ms' AS latency_ms,
    record ->> 'status_code' AS status_code,
    record ->> 'user_id' AS user_id,
    CASE WHEN record IS NULL THEN line_text END AS error_records
FROM {{line_records}}
