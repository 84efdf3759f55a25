WITH tickets AS (SELECT * REPLACE (lower(trim(service, ' ')) AS service) FROM incidents)
SELECT incident_id, tickets.service,
    count(event_id) AS request_count,
    avg(latency_ms) AS avg_latency_ms,
    count(status_code) AS status_count,
    avg(is_error::INT) AS error_rate,
    count(DISTINCT user_id) FILTER (is_error) AS affected_users
FROM tickets LEFT JOIN {{valid_events}} AS covered
    ON covered.service = tickets.service
    AND epoch_us(event_time) >= epoch_us(started_at)
    AND epoch_us(event_time) < epoch_us(ended_at)
GROUP BY ALL
