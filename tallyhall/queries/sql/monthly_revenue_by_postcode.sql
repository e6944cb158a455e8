WITH dated AS MATERIALIZED (
    SELECT *, date_trunc('month', created)::DATE AS paid_in
    FROM {{latest_payments}} WHERE created IS NOT NULL),
calendar AS (
    SELECT postcode, unnest(generate_series(min(paid_in), max(paid_in), INTERVAL 1 MONTH))::DATE
                         AS month_start
    FROM dated GROUP BY postcode),
months AS (
    SELECT calendar.*, count(row_ord) AS payment_rows, coalesce(sum(amount), 0) AS gross_amount,
           coalesce(sum(amount_refunded), 0) AS refunded_amount
    FROM calendar
    LEFT JOIN dated ON calendar.postcode IS NOT DISTINCT FROM dated.postcode AND month_start = paid_in
    GROUP BY ALL)
SELECT *, gross_amount - lag(gross_amount) OVER so_far AS gross_change,
       sum(gross_amount) OVER so_far AS running_gross
FROM months WINDOW so_far AS (PARTITION BY postcode ORDER BY month_start)
