WITH history AS (
    SELECT service, hour(event_ts) AS hour_of_day,
        sum(status_count)::BIGINT AS statuses,
        sum(error_rate * status_count) / nullif(sum(status_count), 0) AS baseline_rate
    FROM {{metrics_csv_to_parquet}}
    GROUP BY ALL
)
SELECT hour_start, live.service, status_count, error_rate,
    coalesce(statuses, 0) AS baseline_statuses,
    baseline_rate,
    error_rate / nullif(baseline_rate, 0) AS rate_ratio
FROM {{hourly_metrics}} AS live
LEFT JOIN history ON history.service = live.service AND hour_of_day = hour(hour_start)
