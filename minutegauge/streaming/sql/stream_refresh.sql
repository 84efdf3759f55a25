SELECT * FROM {{batch_refresh}}
