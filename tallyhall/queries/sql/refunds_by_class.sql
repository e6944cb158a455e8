SELECT class_type, class_day, count(*) AS payment_rows,
       count(*) FILTER (WHERE amount_refunded > 0) AS refunded_rows,
       count(*) FILTER (WHERE amount_refunded > 0 AND amount <= amount_refunded) AS full_refunds,
       coalesce(sum(amount_refunded) FILTER (WHERE amount_refunded > 0), 0) AS refunded_amount,
       count(*) FILTER (WHERE amount_refunded > 0) / count(*) AS refund_rate,
       median(epoch(refunded_at) - epoch(created))
           FILTER (WHERE amount_refunded > 0 AND refunded_at >= created) AS median_delay_seconds
FROM {{latest_payments}} GROUP BY class_type, class_day
