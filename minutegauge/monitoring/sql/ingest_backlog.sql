SELECT as_of, count(event_time) AS backlog_events, min(event_time) AS oldest_pending
FROM (SELECT DISTINCT date_trunc('minute', extracted_ts) AS as_of FROM {{tagged_events}})
LEFT JOIN {{valid_events}} ON event_time <= as_of AND extracted_ts > as_of
GROUP BY as_of
