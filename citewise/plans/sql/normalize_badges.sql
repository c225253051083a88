SELECT source_file, file_row, officer_id,
  CASE WHEN v IS NOT NULL THEN lpad(v, CAST(greatest(4, length(v)) AS INTEGER), '0') END AS badge
FROM (SELECT *, nullif(regexp_replace(officer_id, '^\s+|\s+$', '', 'g'), '') AS v FROM ticket_exports)
