WITH attempts AS (
    SELECT request_id, date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start,
        status_code, logged,
        CASE WHEN duration_ms >= 0 THEN duration_ms END AS duration,
        count(logged) OVER (PARTITION BY request_id) AS tries
    FROM lookup_requests
    LEFT JOIN (SELECT DISTINCT *, true AS logged FROM lookup_responses) USING (request_id)
)
SELECT hour_start,
    count(DISTINCT request_id) AS lookup_count,
    count(*) FILTER (tries = 0) AS unanswered_count,
    count(DISTINCT request_id) FILTER (tries > 1) AS retried_count,
    count(logged) AS attempt_count,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_error_count,
    count(*) FILTER (status_code IN (408, 504)) AS timeout_count,
    list(duration ORDER BY duration NULLS LAST)[(count(duration) * 50 + 99) // 100] AS p50_ms,
    list(duration ORDER BY duration NULLS LAST)[(count(duration) * 95 + 99) // 100] AS p95_ms
FROM attempts
GROUP BY hour_start
