WITH usage AS (
    SELECT landed_at::DATE AS landing_date, field_name, json_type, count(*) AS record_count
    FROM {{record_fields}}
    GROUP BY ALL
), dates AS (
    SELECT landed_at::DATE AS landing_date, count(record) AS records
    FROM {{line_records}}
    GROUP BY ALL
)
SELECT landing_date, field_name, json_type, record_count,
    record_count / records AS record_share,
    field_name IN (
        'event_id', 'timestamp', 'service', 'event_type', 'latency_ms', 'status_code', 'user_id'
    ) AS declared,
    landing_date = min(landing_date) OVER (PARTITION BY field_name, json_type) AS is_new
FROM usage JOIN dates USING (landing_date)
