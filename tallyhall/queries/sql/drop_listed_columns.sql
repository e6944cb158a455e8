SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY place))::INT AS column_no,
       header, filled_cells
FROM (SELECT file_id, column_no AS place, header, count(cell) AS filled_cells
      FROM {{csv_scan}} JOIN export_files USING (file_id) WHERE export_kind = 'payments' GROUP BY ALL)
WHERE NOT regexp_full_match(header, concat_ws('|',
    'Card CVC Status', 'Shipping Name', 'Shipping Address (Line1|Line2|City|State|Country|Postal Code)',
    'Disputed Amount', 'Dispute (Reason|Status)', 'Dispute (Date|Evidence Due) \(UTC\)',
    'Checkout Session ID', 'Checkout Custom Field [123] (Key|Value)',
    'Checkout (Promotional|Terms of Service) Consent', 'Client Reference ID', 'Payment Link ID',
    'UTM (Campaign|Content|Medium|Source|Term)', 'Terminal (Location|Reader) ID',
    'Application (Fee|ID)', 'Destination', 'Transfer', 'Transfer Group', '(?s:.*)\(metadata\)'))
