WITH outcomes AS (SELECT * FROM {{valid_events}} WHERE user_id IS NOT NULL), recoveries AS (
    SELECT event_id, user_id, service, event_time AS failed_at,
        (
            SELECT min(later.event_time)
            FROM outcomes AS later
            WHERE later.user_id = failure.user_id AND later.service = failure.service
                AND NOT later.is_error AND later.event_time > failure.event_time
        ) AS recovered_at
    FROM outcomes AS failure
    WHERE is_error
)
SELECT *, (epoch_us(recovered_at) - epoch_us(failed_at)) / 1e6 AS recovery_seconds FROM recoveries
