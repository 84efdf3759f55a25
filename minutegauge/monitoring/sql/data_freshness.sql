SELECT service,
    max(event_ts) FILTER (event_ts <= extracted_ts) AS latest_minute,
    max(extracted_ts) AS last_ingested,
    ((SELECT epoch_us(max(extracted_ts)) FROM raw_events) - epoch_us(latest_minute)) // 60000000
        AS stale_minutes,
    count(*) FILTER (event_ts > extracted_ts) AS future_count
FROM {{valid_events}}
GROUP BY service
