WITH input_rows AS (SELECT *, NULL::TIMESTAMP AS extracted_ts FROM {{jsonl_declared_schema}})
SELECT * FROM {{cleaning}}
