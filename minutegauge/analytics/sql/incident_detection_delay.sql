WITH tickets AS (
    SELECT incident_id, lower(trim(service, ' ')) AS service,
        make_timestamp(epoch_us(started_at)) AS started_at,
        make_timestamp(epoch_us(ended_at)) AS ended_at
    FROM incidents
    WHERE service IS NOT NULL AND ended_at > started_at
)
SELECT incident_id, tickets.service, started_at,
    count(event_ts) AS failing_minutes,
    min(event_ts) + INTERVAL 1 MINUTE AS detected_at,
    (epoch_us(detected_at) - epoch_us(started_at)) / 1e6 AS delay_seconds
FROM tickets LEFT JOIN {{failing_minutes}} AS failing
    ON failing.service = tickets.service
    AND event_ts + INTERVAL 1 MINUTE > started_at
    AND event_ts < ended_at
GROUP BY incident_id, tickets.service, started_at
