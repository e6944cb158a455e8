SELECT * EXCLUDE (paid, refunded), row_number() OVER (ORDER BY file_id, record_no) AS row_ord,
       {{decimal_number text=paid}} AS amount, {{decimal_number text=refunded}} AS amount_refunded
FROM (SELECT file_id, record_no, cells['id'] AS payment_id,
             cells['Created date (UTC)'] AS created, cells['Refunded date (UTC)'] AS refunded_at,
             cells['Amount'] AS paid,
             if(map_contains(cells, 'Amount Refunded'), cells['Amount Refunded'], '0') AS refunded,
             cells['Customer ID'] AS customer_id, cells['Customer Email'] AS email,
             cells['Customer Name'] AS customer_name, cells['Payment Link ID'] AS link_id,
             cells['Card Address Zip'] AS zip, cells['Line Item Summary'] AS line_item,
             cells['Checkout Line Item Summary'] AS checkout_line_item
      FROM {{loaded_records}} WHERE export_kind = 'payments')
