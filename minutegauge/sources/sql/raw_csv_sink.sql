SELECT nullif(COLUMNS(* EXCLUDE (extracted_ts)), '') AS "\0", extracted_ts FROM {{parquet_sink}}
