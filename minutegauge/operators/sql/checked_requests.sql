WITH bounds AS (
    SELECT request_id, side,
        regexp_extract(
            trim(bound),
            '^(\d{4})-?(\d\d)-?(\d\d)(?:[T ](\d\d):?(\d\d)(?::?(\d\d)(\.\d+)?)?'
                || '(?:Z|([+-]\d\d):?(\d\d)?)?)?$',
            ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'zone_h', 'zone_mi']
        ) AS p
    FROM (UNPIVOT lookup_requests ON from_ts, to_ts INTO NAME side VALUE bound)
    WHERE bound <> ''
), spelled_out AS (
    SELECT request_id, side,
        format('{}-{}-{} {:0>2}:{:0>2}:{:0>2}{}', p.y, p.mo, p.d, p.h, p.mi, p.s, p.fraction)
            || CASE WHEN p.zone_h = '' THEN '' ELSE format('{}:{:0>2}', p.zone_h, p.zone_mi) END
            AS time_text
    FROM bounds
), parsed AS (
    SELECT request_id,
        bool_or(bound_time IS NULL) AS is_invalid,
        max(bound_time) FILTER (side = 'from_ts') AS from_time,
        max(bound_time) FILTER (side = 'to_ts') AS to_time
    FROM (SELECT *, {{instant}} AS bound_time FROM spelled_out)
    GROUP BY request_id
)
SELECT request_id, lower(nullif(service, '')) AS wanted_service, from_time, to_time,
    CASE
        WHEN is_invalid THEN 'invalid_datetime'
        WHEN to_time < from_time THEN 'reversed_range'
        ELSE 'ok'
    END AS outcome
FROM lookup_requests LEFT JOIN parsed USING (request_id)
