SELECT link_id, client_id, created AS session_created, count(*) AS source_rows
FROM {{cleaned_sessions}} GROUP BY ALL
