SELECT stage, client_id, count(payment_id) FILTER (known) AS payments_count,
       round((epoch_us(max(created) FILTER (known)) - epoch_us(min(created))) // 86400000000 / 30, 2) AS lifetime_months,
       median(amount) FILTER (known) AS monthly_payment,
       ((epoch_us(cutoff) - epoch_us(max(created) FILTER (known))) // 86400000000)::INT AS idle_days,
       if(stage = 'forecast', NULL, bool_and(known OR created >= cutoff + INTERVAL 60 DAY)::INT) AS lapsed
FROM (SELECT *, created < cutoff AS known
      FROM {{latest_payments}},
           (VALUES ('train', TIMESTAMP '2024-09-01'), ('test', TIMESTAMP '2024-11-01'),
                   ('forecast', TIMESTAMP '2025-01-01')) AS stages(stage, cutoff)
      WHERE client_id IS NOT NULL AND created IS NOT NULL)
GROUP BY stage, cutoff, client_id
HAVING bool_or(known AND created >= cutoff - INTERVAL 60 DAY)
