WITH input_events AS (
    SELECT * FROM {{valid_events}} WHERE extracted_ts < event_ts + INTERVAL 11 MINUTE
)
SELECT * FROM {{metrics_by_minute}}
