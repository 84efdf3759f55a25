WITH input_events AS (
    SELECT *
    FROM {{valid_events}}
    WHERE extracted_ts >= TIMESTAMP '2024-02-28 06:00:00'
        AND extracted_ts < TIMESTAMP '2024-02-29 18:00:00'
)
SELECT * FROM {{metrics_by_minute}}
