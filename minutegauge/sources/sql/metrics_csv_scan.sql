SELECT nullif(COLUMNS('.*'), '') AS "\0" FROM stored_metrics
