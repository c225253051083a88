SELECT source_file, file_row, badge, officer_display_name, wg2, static_rule_applied FROM {{overridden}}
