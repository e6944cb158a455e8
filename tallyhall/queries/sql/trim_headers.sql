SELECT file_id, generate_subscripts(fields, 1)::INT AS column_no,
       unnest(fields) AS written_header, unnest(headers) AS header
FROM {{csv_records}} WHERE record_no = 0
