WITH input_tagged AS {{tagged_line_events}}
SELECT * FROM {{layer_counts}}
