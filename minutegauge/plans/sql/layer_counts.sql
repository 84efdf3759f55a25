-- The reconciling counts of the table input_tagged.
SELECT
    count(*) AS raw_count,
    count(*) FILTER (drop_reason IS NULL) AS clean_count,
    count(*) FILTER (drop_reason = 'missing_event_id') AS missing_event_id,
    count(*) FILTER (drop_reason = 'missing_service') AS missing_service,
    count(*) FILTER (drop_reason = 'missing_event_type') AS missing_event_type,
    count(*) FILTER (drop_reason = 'invalid_timestamp') AS invalid_timestamp,
    count(DISTINCT (event_ts, service)) FILTER (drop_reason IS NULL) AS metric_count
FROM input_tagged
