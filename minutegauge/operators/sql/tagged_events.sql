WITH input_rows AS (SELECT * FROM raw_events)
SELECT * FROM {{cleaning}}
