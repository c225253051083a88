SELECT source_file, file_row, badge, wg3, type_before, type, peo_rule_applied FROM {{role_ruled}}
