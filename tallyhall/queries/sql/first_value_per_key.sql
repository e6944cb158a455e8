SELECT client_id, first(zip ORDER BY row_ord) AS first_value
FROM {{client_zips}} WHERE client_id IS NOT NULL AND zip IS NOT NULL GROUP BY client_id
