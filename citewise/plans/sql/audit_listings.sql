SELECT CAST(row_number() OVER (ORDER BY issue_date NULLS LAST, officer_display_name NULLS FIRST, ticket_number NULLS FIRST, source_file, file_row) AS BIGINT) AS position,
  issue_date, officer_display_name, ticket_number, badge, type_before, type
FROM {{role_ruled}} WHERE peo_rule_applied
