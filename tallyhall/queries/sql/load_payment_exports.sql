SELECT file_id, record_no, payment_id,
       {{export_time text=created}} AS created, {{export_time text=refunded_at}} AS refunded_at,
       amount, amount_refunded, customer_id, email, customer_name, link_id, zip, line_item,
       checkout_line_item
FROM {{csv_payments}}
