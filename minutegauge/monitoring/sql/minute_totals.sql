SELECT event_ts, service,
    count(*) AS requests,
    count(latency_ms) AS latencies,
    sum(latency_ms) AS latency_sum,
    count(status_code) AS statuses,
    count(*) FILTER (is_error) AS errors,
    count(DISTINCT user_id) AS users
FROM {{valid_events}}
GROUP BY ALL
