SELECT date_trunc('minute', extracted_ts) AS ingest_minute,
    count(*) AS raw_rows,
    count(*) FILTER (drop_reason IS NULL) AS valid_rows,
    count(error_records) AS malformed_rows,
    count(*) / 60 AS events_per_second,
    sum(count(*)) OVER (ORDER BY ingest_minute RANGE INTERVAL 59 MINUTE PRECEDING) / 3600
        AS trailing_events_per_second
FROM {{tagged_events}}
GROUP BY ingest_minute
