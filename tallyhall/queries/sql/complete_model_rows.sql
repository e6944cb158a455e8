SELECT * FROM {{model_dataset}} WHERE lifetime_months IS NOT NULL AND monthly_payment IS NOT NULL
