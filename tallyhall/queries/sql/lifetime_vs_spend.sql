SELECT client_id, postcode, lifetime_months, total_amount_paid FROM {{client_summary}}
WHERE payments_count > 0 AND lifetime_months > 0 AND total_amount_paid > 0
