WITH known AS (
    SELECT event_ts, service, latency_ms, event_ts::DATE AS event_date,
        quantile_disc(latency_ms, 0.5) OVER (PARTITION BY service, event_ts::DATE) AS day_median_ms
    FROM {{valid_events}}
    WHERE latency_ms IS NOT NULL
), days AS (
    SELECT service, event_date,
        quantile_disc(abs(latency_ms - day_median_ms), 0.5) AS day_deviation_ms
    FROM known
    GROUP BY ALL
)
SELECT event_ts, service, count(*) AS latency_count, quantile_disc(latency_ms, 0.5) AS median_ms,
    day_median_ms, day_deviation_ms
FROM known JOIN days USING (service, event_date)
GROUP BY ALL
HAVING latency_count >= 3 AND median_ms > day_median_ms + 5 * day_deviation_ms::BIGINT
