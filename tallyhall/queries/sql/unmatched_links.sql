SELECT link_id, if(link_rows = 0, 'not_listed', 'unused') AS problem, * EXCLUDE (link_id)
FROM (SELECT link_id,
             (SELECT count(*) FROM payments WHERE link_id = ids.link_id) AS payment_rows,
             (SELECT count(*) FROM checkout_sessions WHERE link_id = ids.link_id) AS session_rows,
             (SELECT count(*) FROM payment_links WHERE link_id = ids.link_id) AS link_rows
      FROM (SELECT link_id FROM payments UNION SELECT link_id FROM checkout_sessions
            UNION SELECT link_id FROM payment_links) ids
      WHERE link_id IS NOT NULL)
WHERE link_rows = 0 OR (payment_rows = 0 AND session_rows = 0)
