SELECT 'payments' AS dataset, count(*) AS row_count, count(*) > 0 AS passed FROM payments
UNION ALL SELECT 'checkout_sessions', count(*), count(*) > 0 FROM checkout_sessions
UNION ALL SELECT 'payment_links', count(*), count(*) > 0 FROM payment_links
