SELECT client_id, date_trunc('month', created)::DATE AS paid_in, coalesce(sum(amount), 0) AS amount
FROM {{latest_payments}} WHERE client_id IS NOT NULL AND created IS NOT NULL GROUP BY ALL
