-- Without extracted_ts, which is the time of the run.
SELECT nullif(COLUMNS('.*'), '') AS "\0" FROM {{jsonl_declared_schema}}
