SELECT source_file, file_row, ticket_number, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_number ORDER BY loaded_at, source_file, file_row) AS rn FROM {{tickets}}
) WHERE ticket_number IS NULL OR rn = 1
