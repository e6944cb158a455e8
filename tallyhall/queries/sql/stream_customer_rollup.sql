SELECT * FROM {{customer_rollup}}
