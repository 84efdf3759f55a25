SELECT * EXCLUDE (error_records), error_records AS unparsed_line
FROM {{jsonl_declared_schema}}
WHERE error_records IS NOT NULL
