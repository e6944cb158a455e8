SELECT coalesce(strftime(created, '%Y-%m'), 'unknown') AS payment_month, count(*) AS row_count,
       count(DISTINCT row_ord) AS payment_rows, coalesce(sum(amount), 0) AS amount_total
FROM {{transactions}} GROUP BY ALL
