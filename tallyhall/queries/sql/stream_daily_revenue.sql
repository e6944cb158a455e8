SELECT created::DATE AS payment_date, class_type, count(*) AS payment_rows,
       coalesce(sum(amount), 0) AS gross_amount, coalesce(sum(amount_refunded), 0) AS refunded_amount
FROM {{latest_payments}} GROUP BY ALL
