SELECT raw_status_code, status_code FROM {{tagged_events}}
