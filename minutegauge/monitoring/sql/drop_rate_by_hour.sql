WITH hours AS (
    SELECT date_trunc('hour', extracted_ts) AS ingest_hour,
        count(*) AS raw_rows,
        count(*) FILTER (drop_reason = 'missing_event_id') AS missing_event_id,
        count(*) FILTER (drop_reason = 'missing_service') AS missing_service,
        count(*) FILTER (drop_reason = 'missing_event_type') AS missing_event_type,
        count(*) FILTER (drop_reason = 'invalid_timestamp') AS invalid_timestamp
    FROM {{tagged_events}}
    GROUP BY ALL
)
SELECT ingest_hour, error_type, raw_rows, dropped_rows, dropped_rows / raw_rows AS drop_rate
FROM (
    UNPIVOT hours ON COLUMNS(* EXCLUDE (ingest_hour, raw_rows))
    INTO NAME error_type VALUE dropped_rows
)
