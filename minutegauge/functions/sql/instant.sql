-- The UTC instant of the column time_text, or null.
CASE WHEN regexp_full_match(
    time_text,
    '\s*\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?\s*'
) THEN
    try_cast(
        regexp_extract(time_text, '\d{4}-\d\d-\d\d(.\d\d:\d\d:\d\d(\.\d{1,6})?)?') AS TIMESTAMP
    ) - coalesce(
        try_cast(ltrim(regexp_extract(time_text, '[+-]\d\d:\d\d'), '+') || ':00' AS INTERVAL),
        INTERVAL 0 HOUR
    )
END
