SELECT source_file, file_row, ticket_number, officer_id
FROM ticket_exports
WHERE regexp_full_match(regexp_replace(officer_id, '^\s+|\s+$', '', 'g'), '[0-9]+')
  AND regexp_replace(officer_id, '^\s+|\s+$', '', 'g') <> '0'
