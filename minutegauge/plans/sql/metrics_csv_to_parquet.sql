WITH sound AS (
    SELECT DISTINCT stored_time, cleaned_service, requests, latency, statuses, rate
    FROM {{stored_values}}
    WHERE stored_time = date_trunc('minute', stored_time)
        AND cleaned_service IS NOT NULL
        AND requests >= 1
        AND statuses BETWEEN 0 AND requests
        AND (avg_latency_ms IS NULL OR (isfinite(latency) AND latency >= 0))
        AND CASE WHEN statuses = 0 THEN error_rate IS NULL ELSE rate BETWEEN 0 AND 1 END
)
SELECT stored_time AS event_ts, cleaned_service AS service, requests AS request_count,
    latency AS avg_latency_ms, statuses AS status_count, rate AS error_rate
FROM sound
QUALIFY count(*) OVER (PARTITION BY stored_time, cleaned_service) = 1
