SELECT
    record ->> 'event_id' AS event_id,
    record ->> 'timestamp' AS timestamp,
    record ->> 'service' AS service,
    record ->> 'event_type' AS event_type,
    try_cast(record ->> 'latency_ms' AS INT) AS latency_ms,
    try_cast(record ->> 'status_code' AS INT) AS status_code,
    record ->> 'user_id' AS user_id
FROM {{line_records}}
WHERE record IS NOT NULL
    AND [] = [
        field FOR field IN ['event_id', 'timestamp', 'service', 'event_type', 'user_id']
        IF json_type(record, field) NOT IN ('NULL', 'VARCHAR')
    ]
    AND [] = [
        field FOR field IN ['latency_ms', 'status_code']
        IF json_type(record, field) <> 'NULL' AND (
            json_type(record, field) NOT IN ('BIGINT', 'UBIGINT')
            OR try_cast(json_extract_string(record, field) AS INT) IS NULL
        )
    ]
