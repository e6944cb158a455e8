SELECT file_id, record_no, export_kind, map_from_entries(list((header, cell))) AS cells
FROM {{csv_scan}} JOIN {{validate_exports}} USING (file_id) WHERE passed GROUP BY ALL
