SELECT payment_month, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       (count(*) - count(cell)) / count(*) AS null_pct
FROM (SELECT coalesce(strftime(created, '%Y-%m'), 'unknown') AS payment_month, payment_id,
             amount::VARCHAR AS amount, client_id, postcode, class_day, class_time
      FROM {{enriched_payments}})
     UNPIVOT INCLUDE NULLS (
         cell FOR column_name IN (payment_id, amount, client_id, postcode, class_day, class_time))
GROUP BY ALL
