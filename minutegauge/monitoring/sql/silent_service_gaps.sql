WITH steps AS (
    SELECT service,
        lag(event_ts) OVER (PARTITION BY service ORDER BY event_ts) + INTERVAL 1 MINUTE
            AS gap_start,
        event_ts AS resumed_at
    FROM {{minute_totals}}
)
SELECT *, date_sub('minute', gap_start, resumed_at) AS silent_minutes
FROM steps
WHERE silent_minutes >= 30
