SELECT source_file, file_row, officer_last_name, coalesce(regexp_matches(officer_last_name, '\s'), FALSE) AS name_format_anomaly
FROM ticket_exports
