WITH compared AS (
    SELECT *,
        sum(statuses) OVER earlier AS earlier_statuses,
        sum(errors) OVER earlier AS earlier_errors
    FROM {{minute_totals}}
    WINDOW earlier AS (
        PARTITION BY service ORDER BY event_ts
        RANGE BETWEEN INTERVAL 360 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT event_ts, service, errors AS error_count, statuses AS status_count,
    errors / statuses AS error_rate,
    earlier_statuses::BIGINT AS baseline_statuses,
    earlier_errors / earlier_statuses AS baseline_rate
FROM compared
WHERE errors >= 3 AND earlier_statuses >= 10
    AND errors * earlier_statuses >= 3 * earlier_errors * statuses
