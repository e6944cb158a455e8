SELECT file_id, record_no, column_no::INT AS column_no, headers[column_no] AS header,
       CASE WHEN fields[column_no] NOT IN (
           '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN',
           'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
       THEN fields[column_no] END AS cell
FROM (SELECT *, generate_subscripts(headers, 1) AS column_no FROM {{csv_records}} WHERE accepted)
