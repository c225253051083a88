SELECT source_file, file_row, ticket_number, badge, officer_name_raw, issue_date, violation_number,
       violation_description, type, status, fine_amount, year_month_key, ticket_count
FROM {{tickets}}
