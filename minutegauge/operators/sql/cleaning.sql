-- Every row of the table input_rows with its raw and cleaned fields and its drop reason.
WITH parsed AS (
    SELECT
        event_id AS raw_event_id,
        service AS raw_service,
        event_type AS raw_event_type,
        latency_ms AS raw_latency_ms,
        status_code AS raw_status_code,
        user_id AS raw_user_id,
        time_text AS timestamp,
        error_records,
        make_timestamp(epoch_us(extracted_ts)) AS extracted_ts,
        {{instant}} AS event_time,
        CASE WHEN regexp_full_match(latency_ms, {{decimal_pattern}})
            THEN trunc(try_cast(latency_ms AS DOUBLE))
        END AS latency_number,
        CASE WHEN regexp_full_match(status_code, {{decimal_pattern}})
            THEN trunc(try_cast(status_code AS DOUBLE))
        END AS status_number
    FROM (SELECT *, timestamp AS time_text FROM input_rows)
), cleaned AS (
    SELECT *,
        lower(trim(raw_event_id, ' ')) AS event_id,
        lower(trim(raw_service, ' ')) AS service,
        lower(trim(raw_event_type, ' ')) AS event_type,
        try_cast(CASE WHEN latency_number >= 0 THEN latency_number END AS INT) AS latency_ms,
        try_cast(CASE WHEN status_number >= 100 THEN status_number END AS INT) AS status_code,
        nullif(trim(raw_user_id, ' '), '') AS user_id,
        date_trunc('minute', event_time) AS event_ts
    FROM parsed
)
SELECT *,
    status_code NOT BETWEEN 200 AND 299 AS is_error,
    CASE
        WHEN coalesce(event_id, '') = '' THEN 'missing_event_id'
        WHEN coalesce(service, '') = '' THEN 'missing_service'
        WHEN coalesce(event_type, '') = '' THEN 'missing_event_type'
        WHEN event_time IS NULL THEN 'invalid_timestamp'
    END AS drop_reason
FROM cleaned
