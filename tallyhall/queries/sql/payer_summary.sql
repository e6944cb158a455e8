WITH paid AS MATERIALIZED (
    SELECT * FROM {{latest_payments}} JOIN {{resolve_identities}} USING (client_id)),
by_payer AS (SELECT * REPLACE (payer_id AS client_id, '' AS postcode) FROM paid)
SELECT payer_id, client_count, totals.* EXCLUDE (client_id, postcode)
FROM (SELECT payer_id, count(DISTINCT client_id) AS client_count FROM paid GROUP BY payer_id)
JOIN {{summary_of source=by_payer}} totals ON payer_id = client_id
