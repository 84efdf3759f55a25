-- The minute metrics of the table input_events.
SELECT event_ts, service,
    count(*) AS request_count,
    avg(latency_ms) AS avg_latency_ms,
    count(status_code) AS status_count,
    avg((status_code NOT BETWEEN 200 AND 299)::INT) AS error_rate
FROM input_events
GROUP BY event_ts, service
