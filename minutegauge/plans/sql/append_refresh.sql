SELECT event_ts, service,
    count(*) AS request_count,
    avg(latency_ms) AS avg_latency_ms,
    count(status_code) AS status_count,
    avg(is_error::INT) AS error_rate,
    count(DISTINCT extracted_ts::DATE) AS batch_count,
    max(extracted_ts::DATE) AS last_batch
FROM {{valid_events}}
GROUP BY ALL
