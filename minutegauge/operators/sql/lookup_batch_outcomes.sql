WITH requests AS {{checked_requests}}, matches AS (
    SELECT request_id, count(*) AS row_total, sum(request_count) AS request_total
    FROM requests JOIN {{displayed_metrics}}
        ON (wanted_service IS NULL OR wanted_service = lower(service))
        AND (from_time IS NULL OR stored_time >= from_time)
        AND (to_time IS NULL OR stored_time <= to_time)
    GROUP BY request_id
)
SELECT request_id, outcome,
    CASE WHEN outcome = 'ok' THEN coalesce(row_total, 0) END AS matched_rows,
    CASE WHEN outcome = 'ok' THEN try_cast(coalesce(request_total, 0) AS BIGINT) END
        AS matched_requests
FROM requests LEFT JOIN matches USING (request_id)
