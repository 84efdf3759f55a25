SELECT landed_at::DATE AS ingest_date, hour(landed_at)::INT AS ingest_hour,
    count(DISTINCT file_name) AS source_files,
    count(*) AS raw_rows,
    count(*) FILTER (record IS NULL) AS malformed_rows
FROM {{line_records}}
GROUP BY ALL
