SELECT link_id, count(*) AS session_count, count(client_id) AS identified_sessions,
       count(*) FILTER (WHERE converted) AS converted_sessions, avg(converted::INT) AS conversion_rate
FROM (SELECT *, EXISTS (SELECT 1 FROM {{clean_payments}} p
                        WHERE p.link_id = s.link_id AND p.client_id = s.client_id
                          AND p.created BETWEEN session_created AND session_created + INTERVAL 24 HOUR
                ) AS converted
      FROM {{distinct_sessions}} s WHERE link_id IS NOT NULL AND session_created IS NOT NULL)
GROUP BY link_id
