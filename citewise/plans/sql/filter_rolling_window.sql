SELECT source_file, file_row, ticket_number, issue_date FROM {{tickets}}
WHERE issue_date >= DATE '2024-12-01' AND issue_date < DATE '2026-01-01'
