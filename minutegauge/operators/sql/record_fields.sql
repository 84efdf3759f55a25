-- One row per top-level field of each well-formed record.
SELECT landed_at, field_name,
    CASE json_type(field_value)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN if(regexp_matches(field_value, '[.eE]'), 'decimal', 'integer')
        ELSE lower(json_type(field_value))
    END AS json_type
FROM (
    SELECT landed_at,
        unnest(json_keys(record)) AS field_name,
        unnest(json_extract(record, '$.*')) AS field_value
    FROM {{line_records}}
)
