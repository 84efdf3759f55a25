SELECT * REPLACE (strftime(event_ts, '%Y-%m-%d %H:%M:%S') AS event_ts) FROM {{batch_refresh}}
