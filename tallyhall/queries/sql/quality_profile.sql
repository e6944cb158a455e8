SELECT column_name, dtype, row_count - non_null_count AS null_count,
       (row_count - non_null_count) / row_count AS null_pct, unique_values
FROM {{column_profile source=wide_transactions}}
WHERE kept OR column_name IN (
    'row_ord', 'payment_id', 'created', 'refunded_at', 'amount', 'amount_refunded', 'email',
    'customer_name', 'client_id', 'link_id', 'link_name', 'session_created', 'postcode',
    'class_day', 'class_time', 'class_type')
