WITH kept AS {{valid_events}}, fields AS (
    SELECT service, 'latency_ms' AS field_name, raw_latency_ms AS raw_value,
        latency_number IS NOT NULL AS is_number, latency_ms IS NOT NULL AS is_usable
    FROM kept
    UNION ALL
    SELECT service, 'status_code', raw_status_code, status_number IS NOT NULL,
        status_code IS NOT NULL
    FROM kept
    UNION ALL
    SELECT service, 'user_id', raw_user_id, false, user_id IS NOT NULL FROM kept
)
SELECT service, field_name,
    count(*) AS event_count,
    count(*) FILTER (coalesce(trim(raw_value, ' '), '') = '') AS missing_count,
    count(*) FILTER (is_number AND NOT is_usable) AS out_of_range_count,
    count(*) FILTER (trim(raw_value, ' ') <> '' AND NOT is_number AND NOT is_usable)
        AS unreadable_count,
    avg(is_usable::INT) AS usable_share
FROM fields
GROUP BY ALL
