SELECT ticket_number, issue_date, year_month_key, type, ticket_count, is_aggregate, team, wg2,
       officer_display_name, etl_version, violation_number, source_file
FROM {{aggregates}}
