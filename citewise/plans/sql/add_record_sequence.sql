SELECT source_file, file_row, CAST(row_number() OVER (ORDER BY source_file, file_row) AS BIGINT) AS record_sequence
FROM ticket_exports
