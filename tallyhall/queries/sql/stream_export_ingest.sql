SELECT file_id, export_kind, passed AS loaded,
       count(DISTINCT record_no) FILTER (WHERE passed) AS records_stored,
       count(cell) FILTER (WHERE passed) AS filled_cells
FROM {{validate_exports}} LEFT JOIN {{csv_scan}} USING (file_id) GROUP BY ALL
