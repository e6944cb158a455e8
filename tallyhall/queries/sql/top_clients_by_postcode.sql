SELECT postcode,
       (row_number() OVER (PARTITION BY postcode ORDER BY total_amount_paid DESC, client_id))::INT
           AS rank_no,
       client_id, payments_count, total_amount_paid, outcome,
       total_amount_paid / nullif(sum(total_amount_paid) OVER (PARTITION BY postcode), 0) AS spend_share
FROM {{client_summary_corrected}} QUALIFY rank_no <= 10
