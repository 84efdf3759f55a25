SELECT event_ts, service, avg_latency_ms FROM {{minute_metrics}}
