SELECT export_kind, header, count(DISTINCT file_id) AS file_count, count(cell) AS filled_cells,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, ' *[+-]?\d{1,18} *')) THEN 'bigint'
            WHEN count(cell) = count({{decimal_number text=cell}}) THEN 'double'
            WHEN bool_and(lower(trim(cell, ' ')) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(cell) = count(*) FILTER (WHERE {{decimal_number text=cell}} = 0) AS droppable
FROM {{csv_scan}} JOIN export_files USING (file_id) GROUP BY export_kind, header
