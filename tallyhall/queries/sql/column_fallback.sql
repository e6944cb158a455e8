SELECT file_id, record_no, payment_id, amount_refunded FROM {{csv_payments}}
