SELECT client_id, postcode, payments_count, refunded_amount, missed_payment FROM {{client_summary}}
