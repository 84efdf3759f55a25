WITH marked AS (
    SELECT *,
        event_ts <= lag(event_ts) OVER (PARTITION BY service ORDER BY event_ts) + INTERVAL 5 MINUTE
            AS continues
    FROM {{failing_minutes}}
), numbered AS (
    SELECT *,
        count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY service ORDER BY event_ts)
            AS episode
    FROM marked
)
SELECT service,
    min(event_ts) AS first_minute,
    max(event_ts) AS last_minute,
    count(DISTINCT event_ts) AS failing_minutes,
    count(*) AS request_count,
    count(*) FILTER (is_error) AS error_count,
    count(DISTINCT user_id) FILTER (is_error) AS affected_users
FROM numbered JOIN {{valid_events}} USING (event_ts, service)
GROUP BY service, episode
