SELECT source_file, file_row, ticket_number, issue_date FROM {{tickets}}
WHERE ticket_number IS NOT NULL AND lower(ticket_number) <> 'nan' AND ticket_number <> '0' AND issue_date IS NOT NULL
