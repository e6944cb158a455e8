WITH active AS MATERIALIZED (
    SELECT *, min(paid_in) OVER (PARTITION BY client_id) AS cohort_month FROM {{client_months}})
SELECT cohort_month, date_diff('month', cohort_month, paid_in)::INT AS month_offset, cohort_size,
       count(*) AS active_clients, count(*) / cohort_size AS retention, sum(amount) AS gross_amount
FROM active
JOIN (SELECT cohort_month, count(DISTINCT client_id) AS cohort_size FROM active GROUP BY ALL)
     USING (cohort_month)
GROUP BY 1, 2, 3
