SELECT row_ord, payment_id, created, refunded_at, amount, amount_refunded, email, customer_name,
       client_id, link_id
FROM {{enriched_payments}}
