SELECT * FROM {{client_summary}} LEFT JOIN {{client_features}} USING (client_id)
