SELECT *
FROM (SELECT 'payments' AS origin, * FROM payments
      UNION ALL BY NAME
      SELECT 'payment_updates' AS origin, update_ord AS row_ord, * FROM payment_updates)
WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY exported_at DESC NULLS LAST, row_ord DESC) = 1
