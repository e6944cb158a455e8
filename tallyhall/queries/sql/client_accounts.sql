SELECT client_id, {{present_text text=customer_id}} AS customer_id, count(*) AS payment_rows
FROM {{enriched_payments}} WHERE client_id IS NOT NULL GROUP BY 1, 2
