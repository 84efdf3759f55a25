SELECT timestamp, event_ts FROM {{tagged_events}}
