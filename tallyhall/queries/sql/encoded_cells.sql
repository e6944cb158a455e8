WITH clients AS MATERIALIZED (
    SELECT client_id, postcode, missed_payment,
           [payments_count::DOUBLE, lifetime_months, monthly_payment] AS figures,
           [postcode, class_day, class_time, class_type] AS categories
    FROM {{complete_model_rows}}),
levels AS (
    SELECT * FROM (SELECT DISTINCT generate_subscripts(categories, 1) + 3 AS place,
                          unnest(categories) AS category FROM clients)
    WHERE category IS NOT NULL QUALIFY row_number() OVER (PARTITION BY place ORDER BY category) > 1),
features AS (
    SELECT *, (row_number() OVER (ORDER BY place, category))::INT AS feature_no,
           ['payments_count', 'lifetime_months', 'monthly_payment',
            'postcode', 'class_day', 'class_time', 'class_type'][place] AS source_column
    FROM (SELECT * FROM levels UNION ALL SELECT unnest([1, 2, 3]), NULL))
SELECT client_id, postcode, missed_payment, feature_no, source_column, category,
       if(place <= 3, figures[place], (categories[place - 3] IS NOT DISTINCT FROM category)::DOUBLE) AS x
FROM features LEFT JOIN clients ON true
