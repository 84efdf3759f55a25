SELECT * FROM {{minute_metrics}} ORDER BY event_ts, service
