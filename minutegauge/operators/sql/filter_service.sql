SELECT * FROM stored_metrics WHERE lower(service) = 'edge-router'
