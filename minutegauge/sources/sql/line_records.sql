WITH input_lines AS (SELECT * FROM event_lines)
SELECT * FROM {{json_records}}
