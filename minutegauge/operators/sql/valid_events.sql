SELECT * FROM {{tagged_events}} WHERE drop_reason IS NULL
