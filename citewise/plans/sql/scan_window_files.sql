SELECT CAST(substr(n, 1, 4) || substr(n, 6, 2) AS INTEGER) AS year_month_key, source_file, file_row, ticket_number
FROM (SELECT *, regexp_extract(source_file, '([^/]*)$', 1) AS n FROM ticket_exports)
WHERE regexp_matches(n, '^[0-9]{4}_[0-9]{2}_eticket_export')
  AND CAST(substr(n, 1, 4) || substr(n, 6, 2) AS INTEGER) BETWEEN 202412 AND 202512
