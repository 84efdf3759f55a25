WITH salvaged AS (
    SELECT *,
        CASE WHEN coalesce(event_id, timestamp, service, event_type, latency_ms, status_code, user_id)
            IS NULL AND regexp_matches(error_records, '^\s*\{')
        THEN [
            closed
            FOR closed IN [array_to_string(parts[1:n], ',') || '}' FOR n IN range(1, len(parts))]
            IF json_valid(closed)
        ][-1] END AS object
    FROM (SELECT *, string_split(error_records, ',') AS parts FROM {{rejected_events}})
), fields AS (
    SELECT
        coalesce(event_id, object ->> 'event_id') AS event_id,
        coalesce(timestamp, object ->> 'timestamp') AS timestamp,
        coalesce(service, object ->> 'service') AS service,
        coalesce(event_type, object ->> 'event_type') AS event_type,
        coalesce(latency_ms, object ->> 'latency_ms') AS latency_ms,
        coalesce(status_code, object ->> 'status_code') AS status_code,
        coalesce(user_id, object ->> 'user_id') AS user_id,
        extracted_ts,
        object IS NOT NULL AS line_repaired
    FROM salvaged
), times AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(timestamp, ' *\d{10} *')
                THEN make_timestamp(try_cast(timestamp AS BIGINT) * 1000000)
            WHEN regexp_full_match(timestamp, ' *\d\d/\d\d/\d{4} \d\d:\d\d *')
                THEN try_strptime(trim(timestamp), '%d/%m/%Y %H:%M')
        END AS other_time
    FROM fields
), input_rows AS (
    -- The two flags pass through cleaning in the column that it leaves alone.
    SELECT * REPLACE (coalesce(other_time::VARCHAR, timestamp) AS timestamp),
        [line_repaired, other_time IS NOT NULL] AS error_records
    FROM times
)
SELECT event_id, service, event_type, latency_ms, status_code, user_id, event_ts, extracted_ts,
    error_records[1] AS line_repaired, error_records[2] AS time_repaired
FROM {{cleaning}}
WHERE drop_reason IS NULL
