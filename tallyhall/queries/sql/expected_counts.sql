WITH clients AS MATERIALIZED (
    SELECT attribute, level, missed_payment AS label
    FROM {{model_dataset}} UNPIVOT (level FOR attribute IN (postcode, class_day, class_time, class_type)))
SELECT attribute, level, label, coalesce(observed, 0) AS observed,
       level_total::DOUBLE * label_total / total AS expected
FROM (SELECT attribute, level, count(*) AS level_total FROM clients GROUP BY ALL)
JOIN (SELECT attribute, label, count(*) AS label_total FROM clients GROUP BY ALL) USING (attribute)
JOIN (SELECT attribute, count(*) AS total FROM clients GROUP BY ALL) USING (attribute)
LEFT JOIN (SELECT *, count(*) AS observed FROM clients GROUP BY ALL) USING (attribute, level, label)
