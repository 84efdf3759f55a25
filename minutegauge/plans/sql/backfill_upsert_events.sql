WITH target AS (SELECT * EXCLUDE (extracted_ts) FROM {{dedup_events}}), source AS (
    WITH input_rows AS (SELECT * FROM backfill_events)
    SELECT event_id, timestamp, service, event_type, latency_ms, status_code, user_id, event_ts
    FROM {{cleaning}}
    WHERE drop_reason IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id
        ORDER BY extracted_ts DESC, timestamp, service, event_type, latency_ms, status_code, user_id
    )
), changed AS (SELECT * FROM source EXCEPT SELECT * FROM target)
SELECT *,
    CASE WHEN event_id IN (SELECT event_id FROM target) THEN 'updated' ELSE 'inserted' END
        AS merge_action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM target ANTI JOIN changed USING (event_id)
