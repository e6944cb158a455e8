WITH active AS MATERIALIZED {{client_months}},
calendar AS (
    SELECT unnest(generate_series(min(paid_in), max(paid_in), INTERVAL 1 MONTH))::DATE AS month_start
    FROM active),
states AS (
    SELECT month_start, bool_or(paid_in = month_start) AS paid_now,
           bool_or(paid_in = month_start - INTERVAL 1 MONTH) AS paid_last_month,
           bool_or(paid_in < month_start) AS paid_ever
    FROM calendar JOIN active ON paid_in <= month_start GROUP BY month_start, client_id)
SELECT month_start, count(*) FILTER (WHERE paid_now) AS active_clients,
       count(*) FILTER (WHERE paid_now AND NOT paid_ever) AS new_clients,
       count(*) FILTER (WHERE paid_now AND paid_last_month) AS retained_clients,
       count(*) FILTER (WHERE paid_now AND paid_ever AND NOT paid_last_month) AS returned_clients,
       count(*) FILTER (WHERE paid_last_month AND NOT paid_now) AS lapsed_clients,
       avg((NOT paid_now)::INT) FILTER (WHERE paid_last_month) AS churn_rate
FROM states GROUP BY month_start
