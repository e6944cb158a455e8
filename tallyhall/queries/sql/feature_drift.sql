WITH sides AS MATERIALIZED (
    SELECT * FROM (SELECT *, 1 AS was, 0 AS now FROM {{model_dataset}}
                   UNION ALL BY NAME SELECT *, 0 AS was, 1 AS now FROM {{csv_model_dataset}})
    WHERE lifetime_months IS NOT NULL AND monthly_payment IS NOT NULL),
sizes AS (SELECT coalesce(sum(was), 0)::BIGINT AS training_rows, coalesce(sum(now), 0)::BIGINT AS new_rows FROM sides),
numbers AS (
    SELECT *, sum(was) OVER upto / nullif(training_rows, 0) - sum(now) OVER upto / nullif(new_rows, 0) AS gap,
           min(x) FILTER (was = 1) OVER whole AS low, max(x) FILTER (was = 1) OVER whole AS high
    FROM sizes, (SELECT was, now, unnest(['payments_count', 'lifetime_months', 'monthly_payment']) AS feature,
                        unnest([payments_count, lifetime_months, monthly_payment]) AS x FROM sides)
    WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY x)),
levels AS (
    SELECT feature, x, sum(was) AS was, sum(now) AS now,
           sum(was / nullif(training_rows, 0) - now / nullif(new_rows, 0)) AS gap
    FROM sizes, (SELECT was, now, unnest(['postcode', 'class_day', 'class_time', 'class_type']) AS feature,
                        unnest([postcode, class_day, class_time, class_type]) AS x FROM sides)
    GROUP BY feature, x)
SELECT feature, training_rows, new_rows, distance, unseen::BIGINT AS unseen_rows
FROM sizes, (SELECT feature, max(abs(gap)) AS distance, sum(if(x BETWEEN low AND high, 0, now)) AS unseen
             FROM numbers GROUP BY feature
             UNION ALL
             SELECT feature, sum(abs(gap)) / 2, sum(if(was = 0 AND x IS NOT NULL, now, 0))
             FROM levels GROUP BY feature)
