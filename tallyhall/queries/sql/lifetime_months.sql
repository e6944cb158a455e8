SELECT client_id, postcode, first_payment, last_payment, lifetime_months FROM {{client_summary}}
