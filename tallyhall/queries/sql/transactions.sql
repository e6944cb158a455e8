SELECT row_ord, payment_id, created, refunded_at, amount, amount_refunded, email, customer_name,
       client_id, link_id, link_name, session_created, postcode, class_day, class_time, class_type
FROM {{wide_transactions}}
