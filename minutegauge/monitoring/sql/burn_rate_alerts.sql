WITH windows AS (
    SELECT event_ts, service,
        sum(errors) OVER last_hour AS long_errors,
        sum(statuses) OVER last_hour AS long_statuses,
        sum(errors) OVER last_five AS short_errors,
        sum(statuses) OVER last_five AS short_statuses
    FROM {{minute_totals}}
    WINDOW in_order AS (PARTITION BY service ORDER BY event_ts),
        last_hour AS (in_order RANGE INTERVAL 59 MINUTE PRECEDING),
        last_five AS (in_order RANGE INTERVAL 4 MINUTE PRECEDING)
)
SELECT event_ts, service,
    long_statuses::BIGINT AS long_status_count,
    100 * long_errors / long_statuses AS long_burn_rate,
    100 * short_errors / short_statuses AS short_burn_rate
FROM windows
WHERE long_statuses >= 20 AND short_errors > 0
    AND 1000 * long_errors >= 144 * long_statuses
    AND 1000 * short_errors >= 144 * short_statuses
