SELECT postcode, floor(lifetime_months)::BIGINT AS lifetime_from,
       (floor(total_amount_paid / 50) * 50)::BIGINT AS spend_from, count(*) AS client_count
FROM {{lifetime_vs_spend}} GROUP BY ALL
