-- One row per record of the table input_lines. A malformed line has a null record.
WITH parsed AS (
    SELECT *,
        CASE json_type(CASE WHEN json_valid(line_text) THEN line_text END)
            WHEN 'OBJECT' THEN [try_cast(line_text AS JSON)]
            WHEN 'ARRAY' THEN json_extract(try_cast(line_text AS JSON), '$[*]')
        END AS elements
    FROM input_lines
    WHERE regexp_matches(line_text, '[^ \t\r\n]')
)
SELECT file_name, line_no, make_timestamp(epoch_us(landed_at)) AS landed_at, line_text,
    unnest(
        CASE WHEN len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements)
            THEN elements ELSE [NULL::JSON]
        END
    ) AS record
FROM parsed
