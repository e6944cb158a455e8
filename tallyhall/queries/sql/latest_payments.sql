SELECT row_ord, payment_id, created, refunded_at, amount, amount_refunded, client_id, link_id,
       postcode, class_day, class_time, class_type
FROM {{enriched_payments payments=last_versions}}
