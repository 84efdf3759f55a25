SELECT extracted_ts::DATE AS ingest_date,
    coalesce(nullif(service, ''), 'UNKNOWN') AS service,
    count(*) AS raw_rows,
    count(*) FILTER (drop_reason = 'missing_event_id') AS missing_event_id,
    count(*) FILTER (drop_reason = 'missing_service') AS missing_service,
    count(*) FILTER (drop_reason = 'missing_event_type') AS missing_event_type,
    count(*) FILTER (drop_reason = 'invalid_timestamp') AS invalid_timestamp,
    count(drop_reason) / count(*) AS drop_rate
FROM {{tagged_events}}
GROUP BY ALL
