SELECT session_id, coalesce(email, customer_name) AS client_id FROM {{standardize_customer}}
