SELECT event_date, service,
    if(event_date < DATE '2024-02-29', 'summary', 'events') AS tier,
    if(event_date < DATE '2024-02-29', count(DISTINCT event_ts), count(*)) AS stored_rows,
    count(*) AS request_count,
    sum(latency_ms)::DOUBLE / nullif(count(latency_ms), 0) AS avg_latency_ms,
    count(status_code) AS status_count,
    count(*) FILTER (is_error) / nullif(count(status_code), 0) AS error_rate
FROM (SELECT *, event_ts::DATE AS event_date FROM {{valid_events}})
GROUP BY event_date, service
