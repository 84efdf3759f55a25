SELECT 'ok' AS status, count(*) AS metrics_rows FROM stored_metrics
