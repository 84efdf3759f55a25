WITH lags AS (
    SELECT date_trunc('hour', extracted_ts) AS ingest_hour, service,
        (epoch_us(extracted_ts) - epoch_us(event_time)) / 1e6 AS seconds
    FROM {{valid_events}}
)
SELECT ingest_hour, service,
    count(*) AS event_count,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_lag_seconds,
    list(seconds ORDER BY seconds)[(count(*) * 95 + 99) // 100] AS p95_lag_seconds,
    max(seconds) AS max_lag_seconds,
    count(*) FILTER (seconds > 600) AS late_count,
    count(*) FILTER (seconds < 0) AS early_count
FROM lags
GROUP BY ingest_hour, service
