WITH metrics AS {{minute_metrics}}, grid AS (
    SELECT service, midnight + to_minutes(unnest(range(1440))) AS event_ts
    FROM (SELECT DISTINCT service, event_ts::DATE::TIMESTAMP AS midnight FROM metrics)
)
SELECT event_ts, service,
    coalesce(request_count, 0) AS request_count,
    avg_latency_ms,
    coalesce(status_count, 0) AS status_count,
    error_rate,
    last_value(avg_latency_ms IGNORE NULLS) OVER (PARTITION BY service ORDER BY event_ts)
        AS last_latency_ms
FROM grid LEFT JOIN metrics USING (event_ts, service)
