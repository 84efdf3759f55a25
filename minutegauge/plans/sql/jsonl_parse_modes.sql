SELECT 'keep' AS policy, count(*) AS records FROM {{line_records}}
UNION ALL
SELECT 'skip', count(record) FROM {{line_records}}
UNION ALL
SELECT 'fail', coalesce(sum(records_loaded), 0)::BIGINT FROM {{jsonl_fail_fast}}
