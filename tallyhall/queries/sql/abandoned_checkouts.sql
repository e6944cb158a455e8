WITH paid AS MATERIALIZED {{clean_payments}}
SELECT client_id, link_id, count(*) AS session_count, max(session_created) AS last_session,
       EXISTS (SELECT 1 FROM paid WHERE paid.client_id = s.client_id) AS paid_elsewhere
FROM {{distinct_sessions}} s
WHERE link_id IS NOT NULL AND client_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM paid WHERE paid.client_id = s.client_id AND paid.link_id = s.link_id)
GROUP BY client_id, link_id
