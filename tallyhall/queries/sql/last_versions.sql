SELECT * FROM {{payments}}
QUALIFY payment_id IS NULL OR row_ord = max(row_ord) OVER (PARTITION BY payment_id)
