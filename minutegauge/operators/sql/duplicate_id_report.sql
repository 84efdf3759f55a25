SELECT event_id,
    count(*) AS copies,
    count(DISTINCT (event_time, service, event_type, latency_ms, status_code, user_id)) AS variants,
    min(extracted_ts) AS first_ingested,
    max(extracted_ts) AS last_ingested
FROM {{valid_events}}
GROUP BY event_id
HAVING count(*) > 1
