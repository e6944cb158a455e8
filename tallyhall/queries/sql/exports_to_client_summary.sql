SELECT *
FROM {{client_summary payments=csv_payments checkout_sessions=csv_sessions payment_links=csv_links}}
