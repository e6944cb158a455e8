SELECT link_id, (SELECT min(link_name) FROM payment_links l WHERE l.link_id = p.link_id) AS link_name,
       count(*) AS payment_rows, count(DISTINCT client_id) AS client_count,
       coalesce(sum(amount), 0) AS gross_amount, coalesce(sum(amount_refunded), 0) AS refunded_amount,
       coalesce(sum(amount), 0) - coalesce(sum(amount_refunded), 0) AS net_amount,
       min(created) AS first_payment, max(created) AS last_payment
FROM {{latest_payments}} p GROUP BY link_id
