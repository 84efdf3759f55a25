WITH fields AS (
    SELECT field_name, nullif(json_type, 'null') AS kind FROM {{record_fields}}
    UNION ALL
    SELECT 'error_records', 'string' FROM {{line_records}} WHERE record IS NULL
)
SELECT field_name,
    CASE
        WHEN bool_and(kind = 'integer') THEN 'bigint'
        WHEN bool_and(kind IN ('integer', 'decimal')) THEN 'double'
        WHEN bool_and(kind = 'boolean') THEN 'boolean'
        WHEN bool_and(kind = 'array') THEN 'array'
        WHEN bool_and(kind = 'object') THEN 'struct'
        ELSE 'string'
    END AS inferred_type,
    count(kind) AS filled_records
FROM fields
GROUP BY field_name
