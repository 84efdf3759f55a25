SELECT event_ts, service,
    requests AS request_count,
    latency_sum / nullif(latencies, 0) AS avg_latency_ms,
    errors / nullif(statuses, 0) AS error_rate,
    users AS user_count,
    (requests - latencies) / requests AS missing_latency_share,
    (hour(event_ts) * 60 + minute(event_ts))::INT AS minute_of_day,
    coalesce(sum(requests) OVER last_minute, 0)::BIGINT AS requests_prev_1,
    coalesce(sum(requests) OVER last_hour, 0)::BIGINT AS requests_prev_60,
    sum(latency_sum) OVER last_hour / nullif(sum(latencies) OVER last_hour, 0) AS latency_prev_60,
    sum(errors) OVER last_hour / nullif(sum(statuses) OVER last_hour, 0) AS error_rate_prev_60,
    date_sub('minute', max(event_ts) FILTER (errors > 0) OVER all_earlier, event_ts)
        AS minutes_since_error
FROM {{minute_totals}}
WINDOW in_order AS (PARTITION BY service ORDER BY event_ts),
    last_minute AS (
        in_order RANGE BETWEEN INTERVAL 1 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ),
    last_hour AS (
        in_order RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ),
    all_earlier AS (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
