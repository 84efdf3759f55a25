WITH history AS {{metrics_csv_to_parquet}}
SELECT * FROM history
UNION ALL BY NAME
SELECT event_ts, service,
    count(*) AS request_count,
    avg(latency_ms) AS avg_latency_ms,
    count(status_code) AS status_count,
    avg(is_error::INT) AS error_rate,
    count(latency_ms) AS latency_count,
    max(latency_ms) AS max_latency_ms
FROM {{valid_events}}
WHERE (event_ts > (SELECT max(event_ts) FROM history)) IS NOT FALSE
GROUP BY ALL
