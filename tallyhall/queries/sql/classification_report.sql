WITH clients AS MATERIALIZED (
    SELECT missed_payment AS truth, (payments_count = 1)::INT AS predicted FROM {{client_summary}}),
rates AS (
    SELECT class, count(*) FILTER (WHERE truth = class) AS support,
           coalesce(avg((truth = class)::INT) FILTER (WHERE predicted = class), 0) AS p,
           coalesce(avg((predicted = class)::INT) FILTER (WHERE truth = class), 0) AS r
    FROM clients, (SELECT truth AS class FROM clients UNION SELECT predicted FROM clients)
    GROUP BY class),
classes AS (SELECT *, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f FROM rates)
SELECT class::VARCHAR AS report_row, p AS "precision", r AS recall, f AS f1_score, support FROM classes
UNION ALL
SELECT 'accuracy', avg(hit), avg(hit), avg(hit), count(*)
FROM (SELECT (truth = predicted)::INT AS hit FROM clients) HAVING count(*) > 0
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM classes HAVING count(*) > 0
