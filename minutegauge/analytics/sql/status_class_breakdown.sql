SELECT date_trunc('hour', event_ts) AS hour_start, service,
    count(*) FILTER (status_code // 100 = 1) AS count_1xx,
    count(*) FILTER (status_code // 100 = 2) AS count_2xx,
    count(*) FILTER (status_code // 100 = 3) AS count_3xx,
    count(*) FILTER (status_code // 100 = 4) AS count_4xx,
    count(*) FILTER (status_code // 100 = 5) AS count_5xx,
    count(*) FILTER (status_code >= 600) AS count_other,
    count(*) FILTER (status_code IS NULL) AS count_unknown,
    count(*) FILTER (status_code IN (408, 504)) AS timeout_count,
    avg((status_code // 100 = 5)::INT) AS server_error_rate
FROM {{valid_events}}
GROUP BY ALL
