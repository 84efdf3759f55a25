-- Each stored row's text, and beside it the value that the text stands for.
SELECT * EXCLUDE (time_text),
    {{instant}} AS stored_time,
    nullif(lower(trim(service, ' ')), '') AS cleaned_service,
    CASE WHEN regexp_full_match(request_count, {{integer_pattern}})
        THEN try_cast(request_count AS BIGINT)
    END AS requests,
    CASE WHEN regexp_full_match(status_count, {{integer_pattern}})
        THEN try_cast(status_count AS BIGINT)
    END AS statuses,
    nullif(try_cast(avg_latency_ms AS DOUBLE), 'nan') AS latency,
    nullif(try_cast(error_rate AS DOUBLE), 'nan') AS rate
FROM (SELECT *, event_ts AS time_text FROM {{metrics_csv_scan}})
