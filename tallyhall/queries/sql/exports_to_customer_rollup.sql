SELECT * FROM {{customer_rollup payments=csv_payments}}
