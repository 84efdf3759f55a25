SELECT event_ts, service, error_rate FROM {{minute_metrics}}
