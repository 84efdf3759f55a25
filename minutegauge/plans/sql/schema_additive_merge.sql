SELECT event_ts::DATE AS event_date, service,
    count(*) AS request_count,
    count(zone) AS zoned_count,
    count(DISTINCT zone) AS zone_count,
    count(*) FILTER (attempt > 1) AS retried_count,
    max(attempt) AS max_attempt
FROM {{schema_version_compat}}
GROUP BY ALL
