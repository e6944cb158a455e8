SELECT * FROM (
    SELECT row_ord, payment_id, payment_id IS NULL AS no_payment_id, created IS NULL AS no_time,
           amount IS NULL AS no_amount, client_id IS NULL AS no_client,
           postcode IS NULL AS no_postcode,
           row_ord NOT IN (SELECT row_ord FROM {{last_versions}}) AS superseded
    FROM {{enriched_payments}})
WHERE no_payment_id OR no_time OR no_amount OR no_client OR no_postcode OR superseded
