SELECT *, customers_of_client = 1 AND clients_of_customer = 1 AS one_to_one
FROM (SELECT *, count(*) OVER (PARTITION BY client_id) AS customers_of_client,
             count(*) OVER (PARTITION BY customer_id) AS clients_of_customer
      FROM {{client_accounts}} WHERE customer_id IS NOT NULL)
