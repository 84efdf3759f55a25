-- Without started_at and duration_seconds, which are measured.
SELECT extracted_ts::DATE AS batch_date,
    'succeeded' AS status,
    count(*) AS raw_count,
    count(*) FILTER (drop_reason IS NULL) AS clean_count,
    count(drop_reason) AS dropped_count,
    count(DISTINCT (event_ts, service)) FILTER (drop_reason IS NULL) AS metric_count,
    max(event_ts) FILTER (drop_reason IS NULL) AS latest_minute
FROM {{tagged_events}}
GROUP BY ALL
