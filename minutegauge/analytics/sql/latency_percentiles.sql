WITH hours AS (
    SELECT date_trunc('hour', event_ts) AS hour_start, service,
        count(latency_ms) AS latency_count,
        list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS ascending
    FROM {{valid_events}}
    GROUP BY ALL
)
SELECT hour_start, service, latency_count,
    ascending[(latency_count * 50 + 99) // 100] AS p50_ms,
    ascending[(latency_count * 95 + 99) // 100] AS p95_ms,
    ascending[(latency_count * 99 + 99) // 100] AS p99_ms,
    ascending[latency_count] AS max_ms
FROM hours
