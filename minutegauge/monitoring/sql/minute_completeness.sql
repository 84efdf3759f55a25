WITH minutes AS (
    SELECT service, event_ts, wait_minutes,
        count(*) AS events,
        count(*) FILTER (extracted_ts < event_ts + to_minutes(1 + wait_minutes)) AS arrived
    FROM (SELECT *, unnest([0, 1, 5, 10, 60, 1440]) AS wait_minutes FROM {{valid_events}})
    GROUP BY ALL
)
SELECT service, wait_minutes,
    sum(events)::BIGINT AS event_count,
    sum(arrived) / sum(events) AS arrived_share,
    count(*) AS minute_count,
    avg((arrived = events)::INT) AS final_share
FROM minutes
GROUP BY ALL
