SELECT raw_user_id, user_id FROM {{tagged_events}}
