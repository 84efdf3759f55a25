WITH stored AS (
    SELECT *, count(*) OVER (PARTITION BY stored_time, lower(trim(service, ' '))) AS same_key
    FROM {{stored_values}}
), failures AS (
    SELECT
        count(*) FILTER ((stored_time = date_trunc('minute', stored_time)) IS NOT TRUE)
            AS bad_minute,
        count(*) FILTER ((service = cleaned_service) IS NOT TRUE) AS bad_service,
        count(*) FILTER ((requests >= 1) IS NOT TRUE) AS bad_request_count,
        count(*) FILTER ((statuses >= 0) IS NOT TRUE) AS bad_status_count,
        count(*) FILTER (statuses > requests) AS statuses_exceed_requests,
        count(avg_latency_ms) FILTER ((isfinite(latency) AND latency >= 0) IS NOT TRUE)
            AS bad_latency,
        count(error_rate) FILTER ((rate BETWEEN 0 AND 1) IS NOT TRUE) AS bad_error_rate,
        count(service) FILTER (stored_time IS NOT NULL AND same_key > 1) AS repeated_key
    FROM stored
)
UNPIVOT failures ON COLUMNS(*) INTO NAME check_name VALUE failed_rows
