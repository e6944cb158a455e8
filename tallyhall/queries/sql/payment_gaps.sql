SELECT *, gap_days // 30 - 1 AS skipped_months
FROM (SELECT *, ((epoch_us(gap_end) - epoch_us(gap_start)) // 86400000000)::INT AS gap_days
      FROM (SELECT client_id, lag(created) OVER (PARTITION BY client_id ORDER BY created) AS gap_start,
                   created AS gap_end
            FROM {{latest_payments}} WHERE client_id IS NOT NULL AND created IS NOT NULL))
WHERE gap_days >= 60
