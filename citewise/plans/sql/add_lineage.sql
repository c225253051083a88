SELECT source_file, file_row, n AS source_file_name,
  'ETICKET_' || upper(regexp_replace(n, '\.[^.]*$', '')) AS data_source, 'CITEWISE_1' AS etl_version,
  TIMESTAMP '2026-03-01 06:00:00' AS processing_timestamp, DATE '2026-03-01' AS processing_date
FROM (SELECT *, regexp_extract(source_file, '([^/]*)$', 1) AS n FROM {{tickets}})
