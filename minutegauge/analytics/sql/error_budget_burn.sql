WITH days AS (
    SELECT service, event_ts::DATE AS event_date,
        count(status_code) AS status_count,
        count(*) FILTER (is_error) AS error_count
    FROM {{valid_events}}
    GROUP BY ALL
), months AS (
    SELECT *,
        100 * error_count / nullif(status_count, 0) AS burn_rate,
        (sum(status_count) OVER so_far)::BIGINT AS month_statuses,
        (sum(error_count) OVER so_far)::BIGINT AS month_errors
    FROM days
    WINDOW so_far AS (PARTITION BY service, date_trunc('month', event_date) ORDER BY event_date)
)
SELECT *,
    100 * month_errors / nullif(month_statuses, 0) AS budget_used,
    100 * month_errors > month_statuses AS exhausted
FROM months
