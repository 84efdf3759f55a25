SELECT * EXCLUDE (stored_time)
FROM {{displayed_metrics}}
WHERE lower(service) = 'edge-router'
    AND stored_time BETWEEN TIMESTAMP '2024-02-22 06:00:14' AND TIMESTAMP '2024-02-26 18:00:00'
