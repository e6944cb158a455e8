SELECT row_ord, p.client_id, p.link_id, created, max(s.session_created) AS session_created,
       date_diff('second', max(s.session_created), created) AS delay_seconds,
       count(s.session_created) AS earlier_sessions
FROM {{latest_payments}} p
LEFT JOIN {{distinct_sessions}} s
       ON p.link_id = s.link_id AND p.client_id = s.client_id AND s.session_created <= created
GROUP BY row_ord, p.client_id, p.link_id, created
