WITH marked AS (
    SELECT *,
        event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
            + INTERVAL 30 MINUTE AS opens
    FROM {{valid_events}}
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS number
    FROM marked
)
SELECT user_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS request_count,
    count(DISTINCT service) AS service_count,
    count(*) FILTER (is_error) AS error_count,
    avg(latency_ms) AS avg_latency_ms
FROM numbered
GROUP BY user_id, number
