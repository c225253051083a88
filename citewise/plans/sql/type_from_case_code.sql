SELECT source_file, file_row, case_type_code, type FROM {{tickets}}
