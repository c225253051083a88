SELECT source_file, file_row, badge, officer_display_name, title, team, wg1, wg2, wg3, wg4, wg5,
       roster_status, officer_match_quality, assignment_found
FROM {{enriched}}
