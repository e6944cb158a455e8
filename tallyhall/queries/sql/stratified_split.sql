WITH clients AS MATERIALIZED (SELECT client_id, postcode, missed_payment FROM {{complete_model_rows}}),
labels AS (
    SELECT missed_payment, count(*) AS m, sum(count(*)) OVER () AS n,
           (sum(count(*)) OVER () + 3) // 4 AS t
    FROM clients GROUP BY missed_payment),
quotas AS (
    SELECT missed_payment,
           t * m // n + (row_number() OVER (ORDER BY t * m % n DESC, missed_payment)
                         <= t - sum(t * m // n) OVER ())::INT AS quota
    FROM labels)
SELECT client_id, postcode, missed_payment,
       if(row_number() OVER (PARTITION BY missed_payment ORDER BY md5(
              'split|42|' || length(client_id) || ':' || client_id
              || '|' || length(postcode) || ':' || postcode)) <= quota, 'test', 'train') AS split
FROM clients JOIN quotas USING (missed_payment)
