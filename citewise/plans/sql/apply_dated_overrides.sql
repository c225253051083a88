SELECT source_file, file_row, badge, issue_date, officer_display_name, wg2, dated_rule_applied FROM {{dated}}
