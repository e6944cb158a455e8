SELECT dataset, key_columns, row_count, row_count - key_count AS violations,
       row_count = key_count AS passed
FROM (SELECT 'payments' AS dataset, 'payment_id' AS key_columns, count(*) AS row_count,
             count(DISTINCT [payment_id]) AS key_count FROM payments
      UNION ALL SELECT 'payment_links', 'link_id', count(*), count(DISTINCT [link_id])
                FROM payment_links
      UNION ALL SELECT 'checkout_sessions', 'session_id', count(*), count(DISTINCT [session_id])
                FROM checkout_sessions
      UNION ALL SELECT 'checkout_sessions', 'link_id,client_id', count(*),
                       count(DISTINCT [link_id, client_id])
                FROM {{cleaned_sessions}})
