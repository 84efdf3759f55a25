SELECT event_ts, service, request_count FROM {{minute_metrics}}
