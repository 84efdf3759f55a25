SELECT request_id, event_ts, service, request_count, avg_latency_ms, status_count, error_rate
FROM {{checked_requests}} JOIN {{displayed_metrics}} ON wanted_service = lower(service)
WHERE outcome = 'ok'
    AND (from_time IS NULL OR stored_time >= from_time)
    AND (to_time IS NULL OR stored_time <= to_time)
