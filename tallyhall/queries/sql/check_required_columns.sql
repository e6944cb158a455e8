SELECT export_kind, header, count(*) AS file_count, sum(record_count)::BIGINT AS record_count
FROM (SELECT *, unnest(string_split(missing_columns, ',')) AS header
      FROM {{validate_exports}} WHERE missing_columns != '')
GROUP BY ALL
