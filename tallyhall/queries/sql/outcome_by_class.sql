SELECT grain, if(grain = 'all', NULL, class_type) AS class_type,
       if(grain = 'type_day', class_day, NULL) AS class_day, count(*) AS client_count,
       count(*) FILTER (WHERE outcome = 'Active') AS active,
       count(*) FILTER (WHERE outcome = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE outcome = 'Refunded') AS refunded,
       avg(missed_payment) AS missed_rate
FROM (SELECT *, unnest(['type_day', 'type', 'all']) AS grain FROM {{model_dataset}})
GROUP BY 1, 2, 3
