SELECT * EXCLUDE (error_records) FROM {{jsonl_declared_schema}} WHERE error_records IS NULL
