SELECT column_name,
       any_value(CASE entry.dtype WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                                  ELSE lower(entry.dtype) END) AS dtype,
       count(*) AS row_count,
       count(cell) AS non_null_count,
       count(DISTINCT cell) AS unique_values,
       coalesce(bool_or(cell IS NOT NULL
                        AND (entry.dtype = 'VARCHAR' OR cell NOT IN ('0', '0.0', 'false'))), false)
           OR (any_value(entry.dtype) = 'BOOLEAN' AND count(cell) > 0 AND count(cell) < count(*)) AS kept
FROM (SELECT *, CASE WHEN entry.dtype != 'DOUBLE' THEN entry.shown
                     WHEN entry.shown = '-0.0' THEN '0.0'
                     WHEN entry.shown NOT LIKE '%nan' THEN entry.shown END AS cell
      FROM (SELECT {'dtype': typeof(COLUMNS(*)), 'shown': COLUMNS(*)::VARCHAR} FROM {{source}})
           UNPIVOT (entry FOR column_name IN (COLUMNS(*))))
GROUP BY column_name
