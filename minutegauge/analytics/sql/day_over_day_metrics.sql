WITH today AS {{hourly_metrics}}, yesterday AS (
    SELECT * REPLACE (hour_start + INTERVAL 24 HOUR AS hour_start) FROM today
)
SELECT hour_start, service,
    coalesce(today.request_count, 0) AS request_count,
    today.avg_latency_ms,
    coalesce(today.status_count, 0) AS status_count,
    today.error_rate,
    coalesce(yesterday.request_count, 0) AS previous_request_count,
    yesterday.avg_latency_ms AS previous_avg_latency_ms,
    yesterday.error_rate AS previous_error_rate,
    coalesce(today.request_count, 0) / yesterday.request_count AS request_ratio
FROM today FULL JOIN yesterday USING (hour_start, service)
WHERE epoch_us(hour_start) <= (SELECT epoch_us(max(extracted_ts)) FROM raw_events)
