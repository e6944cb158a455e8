SELECT link_id, created, session_id FROM checkout_sessions
