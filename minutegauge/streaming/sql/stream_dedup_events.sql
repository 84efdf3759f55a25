SELECT * FROM {{dedup_events}}
