SELECT client_id, postcode, list(x ORDER BY feature_no) AS features, missed_payment
FROM {{encoded_cells}} WHERE client_id IS NOT NULL GROUP BY ALL
