SELECT * FROM {{minute_metrics}}
