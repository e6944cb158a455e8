SELECT row_ord, p.link_id, p.client_id, session_created
FROM {{enriched_payments}} p
LEFT JOIN {{distinct_sessions}} s
       ON p.link_id IS NOT DISTINCT FROM s.link_id AND p.client_id IS NOT DISTINCT FROM s.client_id
