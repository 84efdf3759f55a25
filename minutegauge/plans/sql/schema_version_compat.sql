WITH input_lines AS (SELECT * FROM versioned_lines), versioned AS (
    SELECT record, coalesce(record ->> 'schema_version', '2') AS version,
        CASE WHEN regexp_full_match(record ->> 'epoch_ms', {{integer_pattern}})
            THEN try_cast(record ->> 'epoch_ms' AS BIGINT)
        END AS millis
    FROM {{json_records}}
    WHERE record IS NOT NULL
), upgraded AS (
    SELECT record,
        record ->> 'id' AS event_id,
        epoch_ms(CASE WHEN millis BETWEEN 0 AND 253402300799999 THEN millis END)::VARCHAR
            AS timestamp,
        record ->> 'svc' AS service,
        record ->> 'kind' AS event_type,
        (try_cast(record ->> 'latency_us' AS DOUBLE) / 1000)::VARCHAR AS latency_ms,
        record ->> 'status' AS status_code,
        record ->> 'user' AS user_id
    FROM versioned
    WHERE version = '1'
    UNION ALL
    SELECT record, record ->> 'event_id', record ->> 'timestamp', record ->> 'service',
        record ->> 'event_type', record ->> 'latency_ms', record ->> 'status_code',
        record ->> 'user_id'
    FROM versioned
    WHERE version IN ('2', '3')
), input_rows AS (
    -- The record rides through the cleaning in the column that no rule looks at.
    SELECT *, record AS error_records, NULL::TIMESTAMP AS extracted_ts FROM upgraded
)
SELECT coalesce(error_records ->> 'schema_version', '2')::INT AS schema_version,
    event_id, service, event_type, latency_ms, status_code, user_id, event_ts,
    CASE WHEN schema_version = 3 THEN error_records ->> 'zone' END AS zone,
    CASE WHEN schema_version = 3
        AND regexp_full_match(error_records ->> 'attempt', {{integer_pattern}})
        THEN try_cast(error_records ->> 'attempt' AS INT)
    END AS attempt
FROM {{cleaning}}
WHERE drop_reason IS NULL
