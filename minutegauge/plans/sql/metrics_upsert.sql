WITH target AS {{metrics_csv_to_parquet}}, source AS {{minute_metrics}}
SELECT *, 'replaced' AS origin FROM source SEMI JOIN target USING (event_ts, service)
UNION ALL
SELECT *, 'inserted' FROM source ANTI JOIN target USING (event_ts, service)
UNION ALL
SELECT *, 'kept' FROM target ANTI JOIN source USING (event_ts, service)
