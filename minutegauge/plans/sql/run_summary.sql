WITH input_tagged AS {{tagged_events}}
SELECT * FROM {{layer_counts}}
