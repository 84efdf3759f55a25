SELECT event_id, status_code, coalesce(is_error, false) AS is_error FROM {{valid_events}}
