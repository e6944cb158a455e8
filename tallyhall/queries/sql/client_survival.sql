WITH clients AS (
    SELECT min(created) AS began, max(created) AS ended,
           max(max(created)) OVER () - INTERVAL 60 DAY AS cutoff,
           first(postcode ORDER BY row_ord) FILTER (postcode IS NOT NULL) AS home
    FROM {{latest_payments}} WHERE client_id IS NOT NULL AND created IS NOT NULL GROUP BY client_id),
days AS (
    SELECT postcode, ((epoch_us(least(ended, cutoff)) - epoch_us(began)) // 86400000000)::INT AS duration_days,
           count(*) FILTER (ended <= cutoff) AS left_clients, count(*) FILTER (ended > cutoff) AS censored_clients
    FROM (SELECT *, unnest(['ALL', home]) AS postcode FROM clients)
    WHERE began <= cutoff AND postcode IS NOT NULL GROUP BY ALL)
SELECT *, product(1 - left_clients / at_risk) OVER (PARTITION BY postcode ORDER BY duration_days) AS survival
FROM (SELECT postcode, duration_days,
             sum(left_clients + censored_clients) OVER (PARTITION BY postcode ORDER BY duration_days DESC)::BIGINT AS at_risk,
             left_clients, censored_clients
      FROM days)
