WITH hours AS (
    SELECT date_trunc('hour', event_ts) AS hour_start, service,
        count(*) FILTER (is_error) AS error_count,
        count(status_code) AS status_count,
        error_count / status_count AS error_rate
    FROM {{valid_events}}
    GROUP BY hour_start, service
    HAVING status_count >= 5 AND error_count >= 1
)
SELECT hour_start,
    row_number() OVER (
        PARTITION BY hour_start ORDER BY error_rate DESC, error_count DESC, service
    )::INT AS place,
    service, error_count, status_count, error_rate
FROM hours
QUALIFY place <= 5
