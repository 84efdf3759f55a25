SELECT * EXCLUDE (time_text)
FROM (SELECT *, event_ts AS time_text FROM stored_metrics)
WHERE {{instant}} BETWEEN TIMESTAMP '2024-02-22 06:00:14' AND TIMESTAMP '2024-02-26 18:00:00'
