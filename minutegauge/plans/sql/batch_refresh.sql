WITH input_events AS (SELECT * FROM {{tagged_line_events}} WHERE drop_reason IS NULL)
SELECT * FROM {{metrics_by_minute}}
