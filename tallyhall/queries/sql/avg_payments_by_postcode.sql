SELECT postcode, count(*) AS client_count, avg(payments_count) AS avg_payments,
       (row_number() OVER (ORDER BY avg(payments_count) DESC, postcode))::INT AS rank_no
FROM {{client_summary}} GROUP BY postcode
