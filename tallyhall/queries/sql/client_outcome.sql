SELECT client_id, postcode, payments_count, refunded_amount, outcome FROM {{client_summary}}
