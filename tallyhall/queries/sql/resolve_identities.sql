-- Each client takes the least name among its neighbours, until no name changes.
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT client_id, customer_id,
           if(customer_id IS NULL, client_id, min(client_id) OVER (PARTITION BY customer_id)) AS hub
    FROM {{client_accounts}}),
edges AS MATERIALIZED (
    SELECT client_id AS one, hub AS other FROM pairs UNION SELECT hub, client_id FROM pairs),
payers(client_id, payer_id) USING KEY (client_id) AS (
    SELECT DISTINCT client_id, client_id FROM pairs
    UNION ALL
    SELECT other, min(changed.payer_id)
    FROM payers changed
    JOIN edges ON one = changed.client_id
    JOIN recurring.payers known ON known.client_id = other
    WHERE changed.payer_id < known.payer_id
    GROUP BY other)
SELECT client_id, payer_id, client_count, customer_count
FROM payers
JOIN (SELECT payer_id, count(DISTINCT client_id) AS client_count,
             count(DISTINCT customer_id) AS customer_count
      FROM payers JOIN pairs USING (client_id) GROUP BY payer_id) USING (payer_id)
