SELECT row_ord, client_id, coalesce(zip, first_value) AS filled_zip,
       zip IS NULL AND first_value IS NOT NULL AS was_filled
FROM {{client_zips}} LEFT JOIN {{first_value_per_key}} USING (client_id)
