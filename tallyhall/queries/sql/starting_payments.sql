SELECT * FROM {{last_versions}} WHERE payment_id IS NOT NULL
