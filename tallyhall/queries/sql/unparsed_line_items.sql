SELECT line_item, class_day, class_time, class_type, count(*) AS payment_rows,
       min(row_ord) AS first_row_ord
FROM {{enriched_payments}}
WHERE line_item IS NOT NULL AND (class_day IS NULL OR class_time IS NULL) GROUP BY ALL
