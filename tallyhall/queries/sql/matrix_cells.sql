SELECT postcode AS row_key, column_key, list_position({{weekdays}}, column_key) AS column_no,
       round((avg(total_amount_paid) FILTER (WHERE class_day = column_key))::DECIMAL(30, 9), 2)::DOUBLE
           AS cell_value
FROM (SELECT *, unnest({{weekdays}}) AS column_key FROM {{model_dataset}})
GROUP BY postcode, column_key
