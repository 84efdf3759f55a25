SELECT event_ts, service, status_count FROM {{minute_metrics}}
