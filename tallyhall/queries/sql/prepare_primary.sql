WITH cleaned_payments AS (
    SELECT * EXCLUDE (postcode, class_day, class_time, class_type) FROM {{enriched_payments}})
SELECT dataset, column_name, kept OR column_name = 'client_id' AS kept, row_count, non_null_count
FROM (SELECT 'payments' AS dataset, * FROM {{column_profile source=cleaned_payments}}
      UNION ALL SELECT 'checkout_sessions', * FROM {{column_profile source=cleaned_sessions}}
      UNION ALL SELECT 'payment_links', * FROM {{column_profile source=payment_links}})
