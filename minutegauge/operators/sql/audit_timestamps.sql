-- Without cleaned_at, which is the time of the run.
SELECT event_id, extracted_ts FROM {{valid_events}}
