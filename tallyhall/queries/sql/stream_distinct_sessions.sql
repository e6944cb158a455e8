SELECT link_id, client_id, session_created FROM {{distinct_sessions}}
