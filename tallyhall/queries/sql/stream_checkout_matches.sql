SELECT row_ord, session_created, payment_id, link_id, client_id, created,
       date_diff('second', session_created, created) AS delay_seconds
FROM {{clean_payments}} JOIN {{distinct_sessions}} USING (link_id, client_id)
WHERE created BETWEEN session_created AND session_created + INTERVAL 24 HOUR
