SELECT *, {{lifetime}} AS lifetime_months,
       CASE WHEN payments_count = 1 AND refunded_amount > 0 THEN 'Refunded'
            WHEN payments_count > 1 AND refunded_amount = 0 THEN 'Cancelled'
            ELSE 'Active' END AS outcome,
       (refunded_amount > 0 OR payments_count = 1)::INT AS missed_payment
FROM (SELECT client_id, postcode, count(payment_id) AS payments_count,
             min(created) AS first_payment, max(created) AS last_payment,
             coalesce(sum(amount_refunded), 0) AS refunded_amount,
             coalesce(sum(amount), 0) AS total_amount_paid
      FROM {{source}} WHERE client_id IS NOT NULL AND postcode IS NOT NULL GROUP BY ALL)
