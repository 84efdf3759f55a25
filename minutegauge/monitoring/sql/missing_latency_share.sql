WITH hours AS (
    SELECT date_trunc('hour', event_ts) AS hour_start, service,
        count(*) AS request_count,
        count(*) FILTER (latency_ms IS NULL) AS missing_count
    FROM {{valid_events}}
    GROUP BY ALL
)
SELECT *,
    missing_count / request_count AS missing_share,
    (
        SELECT sum(other.missing_count) / sum(other.request_count)
        FROM hours AS other
        WHERE other.service = hours.service AND other.hour_start <> hours.hour_start
    ) AS usual_share,
    request_count >= 5 AND missing_count * 2 >= request_count AS alert
FROM hours
