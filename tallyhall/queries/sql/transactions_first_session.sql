SELECT row_ord, payment_id, created, amount, client_id, link_id,
       (SELECT min(link_name) FROM payment_links l WHERE l.link_id = p.link_id) AS link_name,
       session_created, coalesce(session_count, 0) AS session_count
FROM {{clean_payments}} p
LEFT JOIN (SELECT link_id, client_id, min(session_created) AS session_created,
                  count(session_created) AS session_count
           FROM {{distinct_sessions}} GROUP BY ALL) USING (link_id, client_id)
