SELECT * EXCLUDE (stored_time) FROM {{displayed_metrics}}
