SELECT error_type, count(drop_reason) AS count
FROM {{drop_reasons}} LEFT JOIN {{tagged_events}} ON drop_reason = error_type
GROUP BY error_type
