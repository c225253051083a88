SELECT report_file, row_no, badge, officer_display_name, wg1, wg2, wg3, assignment_found FROM {{court_filled}}
