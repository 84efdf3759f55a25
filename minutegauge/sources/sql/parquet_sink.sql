SELECT * REPLACE (make_timestamp(epoch_us(extracted_ts)) AS extracted_ts) FROM raw_events
