WITH periods AS (
    SELECT *,
        unnest(['five_minutes', 'hour', 'day']) AS grain,
        time_bucket(unnest([INTERVAL 5 MINUTE, INTERVAL 1 HOUR, INTERVAL 1 DAY]), event_ts)
            AS period_start
    FROM {{valid_events}}
)
SELECT grain, period_start, coalesce(service, 'ALL') AS service,
    count(*) AS request_count,
    avg(latency_ms) AS avg_latency_ms,
    count(status_code) AS status_count,
    avg(is_error::INT) AS error_rate
FROM periods
GROUP BY grain, period_start, ROLLUP (periods.service)
