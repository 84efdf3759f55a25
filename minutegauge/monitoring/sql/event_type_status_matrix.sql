SELECT service, event_type,
    count(*) FILTER (NOT is_error) AS success_count,
    count(*) FILTER (is_error) AS error_count,
    count(*) FILTER (is_error IS NULL) AS unknown_count,
    avg(is_error::INT) AS error_rate,
    count(*) / sum(count(*)) OVER (PARTITION BY service) AS type_share
FROM {{valid_events}}
GROUP BY service, event_type
