SELECT session_id, {{cleaned_email}} AS email, {{cleaned_name}} AS customer_name
FROM checkout_sessions
