WITH input_rows AS (
    SELECT
        record ->> 'event_id' AS event_id,
        record ->> 'timestamp' AS timestamp,
        record ->> 'service' AS service,
        record ->> 'event_type' AS event_type,
        record ->> 'latency_ms' AS latency_ms,
        record ->> 'status_code' AS status_code,
        record ->> 'user_id' AS user_id,
        -- The origin rides through the cleaning in the column that no rule looks at.
        {'file_name': file_name, 'is_malformed': record IS NULL} AS error_records,
        landed_at AS extracted_ts
    FROM {{line_records}}
)
SELECT error_records.file_name AS file_name,
    max(extracted_ts) AS landed_at,
    count(*) AS raw_rows,
    count(*) FILTER (error_records.is_malformed) AS malformed_rows,
    count(*) FILTER (drop_reason = 'missing_event_id') AS missing_event_id,
    count(*) FILTER (drop_reason = 'missing_service') AS missing_service,
    count(*) FILTER (drop_reason = 'missing_event_type') AS missing_event_type,
    count(*) FILTER (drop_reason = 'invalid_timestamp') AS invalid_timestamp,
    count(drop_reason) / count(*) AS drop_rate,
    min(event_ts) FILTER (drop_reason IS NULL) AS first_minute,
    max(event_ts) FILTER (drop_reason IS NULL) AS last_minute
FROM {{cleaning}}
GROUP BY ALL
