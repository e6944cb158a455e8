SELECT export_kind, files_loaded, files_refused, records_loaded, records_rejected,
       coalesce(column_count, 0)::INT AS column_count, coalesce(filled_cells, 0) AS filled_cells
FROM (SELECT export_kind, count(*) FILTER (WHERE passed) AS files_loaded,
             count(*) FILTER (WHERE NOT passed) AS files_refused,
             sum(if(passed, record_count, 0))::BIGINT AS records_loaded,
             sum(if(passed, rejected_count, 0))::BIGINT AS records_rejected
      FROM {{validate_exports}} GROUP BY ALL)
LEFT JOIN (SELECT export_kind, count(DISTINCT header) AS column_count, count(cell) AS filled_cells
           FROM {{csv_scan}} JOIN {{validate_exports}} USING (file_id) WHERE passed GROUP BY ALL)
     USING (export_kind)
