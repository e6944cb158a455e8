SELECT row_ord, created, refunded_at FROM {{enriched_payments}}
