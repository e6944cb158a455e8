SELECT p.*, link_name, session_created
FROM {{enriched_payments}} p
LEFT JOIN {{payment_links}} l ON p.link_id IS NOT DISTINCT FROM l.link_id
LEFT JOIN {{distinct_sessions}} s
       ON p.link_id IS NOT DISTINCT FROM s.link_id AND p.client_id IS NOT DISTINCT FROM s.client_id
