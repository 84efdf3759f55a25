WITH input_events AS {{valid_events}}
SELECT * FROM {{metrics_by_minute}}
