WITH accounts AS MATERIALIZED (
    SELECT row_number() OVER () AS account,
           [payments_count::DOUBLE, lifetime_months, total_amount_paid, monthly_payment] AS figures,
           [postcode_outward, class_day, class_time, class_type] AS categories
    FROM {{source}}),
levels AS (
    SELECT * FROM (SELECT DISTINCT generate_subscripts(categories, 1) + 4 AS place,
                          unnest(categories) AS level FROM accounts)
    WHERE level IS NOT NULL QUALIFY row_number() OVER (PARTITION BY place ORDER BY level) > 1),
features AS (
    SELECT *, (row_number() OVER (ORDER BY place, level))::INT AS position,
           concat_ws('_', ['payments_count', 'lifetime_months', 'total_amount_paid', 'monthly_payment',
                           'postcode_outward', 'class_day', 'class_time', 'class_type'][place], level)
               AS feature
    FROM (SELECT * FROM levels UNION ALL SELECT unnest([1, 2, 3, 4]), NULL)),
cells AS (
    SELECT account, position,
           if(place <= 4, figures[place], (categories[place - 4] IS NOT DISTINCT FROM level)::DOUBLE) AS x
    FROM accounts, features),
pairs AS (
    SELECT a.position AS one, b.position AS other, count(*) AS pair_count,
           if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM cells a JOIN cells b USING (account) WHERE a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY ALL)
SELECT a.feature AS feature_a, b.feature AS feature_b, a.position AS position_a,
       b.position AS position_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM features a JOIN features b ON true LEFT JOIN pairs ON one = a.position AND other = b.position
