SELECT source_file, file_row,
  CASE substr(upper(regexp_replace(statute, '^\s+|\s+$', '', 'g')), 1, 1) WHEN 'P' THEN 'Parking' WHEN 'M' THEN 'Moving' ELSE 'Unknown' END AS violation_type
FROM ticket_exports
