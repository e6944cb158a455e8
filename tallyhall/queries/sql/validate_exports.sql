SELECT file_id, export_kind, record_count, rejected_count,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(len(missing) = 0 AND record_count > 0, false) AS passed
FROM (SELECT file_id, export_kind,
             coalesce(record_count, 0) AS record_count, coalesce(rejected_count, 0) AS rejected_count,
             [name FOR name IN CASE export_kind
                  WHEN 'payments' THEN ['Amount', 'Card Address Zip', 'Created date (UTC)',
                                        'Customer Email', 'Customer Name', 'Payment Link ID', 'id']
                  WHEN 'checkout_sessions' THEN ['Payment Link ID']
                  WHEN 'payment_links' THEN ['id'] END
              IF NOT coalesce(list_contains(headers, name), false)] AS missing
      FROM export_files
      LEFT JOIN (SELECT file_id, headers, count(*) FILTER (WHERE accepted) AS record_count,
                        count(*) FILTER (WHERE record_no > 0 AND NOT accepted) AS rejected_count
                 FROM {{csv_records}} GROUP BY ALL) USING (file_id))
