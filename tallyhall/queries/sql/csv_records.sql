-- A file is cut into fields, each with the comma or line end after it; line ends count records.
WITH tokens AS (
    SELECT file_id, export_kind, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10),
                                       '(?:"(?:[^"]|"")*"\r?|[^,\n]*)[,\n]') AS found
          FROM export_files)),
lines AS (
    SELECT file_id, export_kind, line_no,
           list(regexp_replace(token, '(,|\r?\n)$', '') ORDER BY place) AS written
    FROM (SELECT *, count(*) FILTER (WHERE ends_with(token, chr(10))) OVER (
                        PARTITION BY file_id ORDER BY place
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
          FROM tokens)
    GROUP BY ALL),
records AS (
    SELECT file_id, export_kind,
           row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN written] AS fields
    FROM lines WHERE len(written) > 1 OR trim(written[1], ' ') != '')
SELECT records.*, headers, record_no > 0 AND len(fields) <= len(headers) AS accepted
FROM records
JOIN (SELECT file_id, [{{stripped text=field}} FOR field IN fields] AS headers
      FROM records WHERE record_no = 0) USING (file_id)
