WITH files AS (
    SELECT file_name, min(line_no) FILTER (record IS NULL) AS first_bad_line, count(*) AS records
    FROM {{line_records}}
    GROUP BY file_name
)
SELECT file_name,
    first_bad_line IS NULL AS accepted,
    first_bad_line,
    CASE WHEN first_bad_line IS NULL THEN coalesce(records, 0) ELSE 0 END AS records_loaded
FROM (SELECT DISTINCT file_name FROM event_lines) LEFT JOIN files USING (file_name)
