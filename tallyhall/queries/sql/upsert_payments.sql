SELECT payment_id, origin, row_ord AS source_ord, exported_at, created, amount, amount_refunded,
       client_id, link_id, zip, payment_status
FROM {{enriched_payments payments=merged_payments}}
