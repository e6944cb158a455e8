SELECT class_type, class_day, class_time, list_position({{weekdays}}, class_day) AS day_no,
       count(*) AS payment_rows, count(DISTINCT client_id) AS client_count,
       coalesce(sum(amount), 0) AS gross_amount, median(amount) AS median_amount
FROM {{latest_payments}} GROUP BY class_type, class_day, class_time
