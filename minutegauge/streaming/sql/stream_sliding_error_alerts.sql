SELECT window_start, service,
    count(status_code) AS status_count,
    count(*) FILTER (is_error) AS error_count,
    avg(is_error::INT) AS error_rate
FROM (SELECT *, event_ts - to_minutes(unnest(range(5))) AS window_start FROM {{valid_events}})
GROUP BY ALL
HAVING status_count >= 5 AND error_count * 2 >= status_count
