SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start,
    count(*) AS lookup_count,
    count(*) FILTER (outcome <> 'ok') AS refused_count,
    count(*) FILTER (matched_rows = 0) AS empty_count,
    coalesce(sum(matched_rows), 0)::BIGINT AS served_rows,
    max(matched_rows) AS largest_answer
FROM lookup_requests JOIN {{lookup_batch_outcomes}} USING (request_id)
GROUP BY ALL
