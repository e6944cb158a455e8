SELECT link_id, count(*) AS payment_rows, sum(copies)::BIGINT AS transaction_rows,
       count(*) FILTER (WHERE copies > 1) AS multiplied_payments, max(copies) AS max_copies,
       sum(nameless)::BIGINT AS nameless_rows, coalesce(sum(amount), 0) AS payment_amount,
       coalesce(sum(joined_amount), 0) AS transaction_amount
FROM (SELECT link_id, row_ord, amount, count(*) AS copies, sum(amount) AS joined_amount,
             count(*) - count(client_id) AS nameless
      FROM {{transactions}} GROUP BY ALL)
GROUP BY link_id
