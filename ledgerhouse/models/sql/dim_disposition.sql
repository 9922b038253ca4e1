SELECT * FROM stg_dispositions
