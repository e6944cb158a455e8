SELECT *, {{lifetime}} AS lifetime_months
FROM (SELECT customer_id, count(payment_id) AS payments_count,
             min(created) AS first_payment, max(created) AS last_payment,
             coalesce(sum(amount), 0) AS total_amount_paid, median(amount) AS monthly_payment,
             {{first_known detail=postcode_outward}} AS postcode_outward,
             {{first_known detail=class_day}} AS class_day,
             {{first_known detail=class_time}} AS class_time,
             {{first_known detail=class_type}} AS class_type
      FROM {{prepare_unified}} GROUP BY customer_id)
