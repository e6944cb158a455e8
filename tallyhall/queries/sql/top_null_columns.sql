SELECT (row_number() OVER (ORDER BY null_pct DESC, list_position([
           'row_ord', 'payment_id', 'created', 'amount', 'amount_refunded', 'refunded_at',
           'customer_id', 'email', 'customer_name', 'link_id', 'zip', 'line_item',
           'checkout_line_item', 'currency', 'payment_status', 'captured', 'fee', 'taxes_on_fee',
           'description', 'card_cvc_status', 'shipping_name', 'disputed_amount', 'dispute_reason',
           'checkout_session_id', 'utm_source', 'application_fee', 'client_id', 'link_name',
           'session_created', 'postcode', 'class_day', 'class_time', 'class_type'
       ], column_name)))::INT AS rank_no, *
FROM {{quality_profile}} ORDER BY rank_no LIMIT 10
