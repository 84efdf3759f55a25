SELECT file_name, line_no, landed_at, line_text AS error_records
FROM {{line_records}}
WHERE record IS NULL
