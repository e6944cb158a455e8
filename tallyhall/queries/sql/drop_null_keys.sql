SELECT row_ord, client_id, postcode FROM {{enriched_payments}}
WHERE client_id IS NOT NULL AND postcode IS NOT NULL
