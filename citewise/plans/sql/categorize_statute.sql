SELECT source_file, file_row, statute,
  CASE WHEN s IS NULL OR s = '' THEN 'UNKNOWN'
       WHEN contains(s, '39:') OR contains(s, 'TITLE 39') THEN 'TRAFFIC_TITLE39'
       WHEN contains(s, 'ORD') OR contains(s, 'MUNICIPAL') THEN 'MUNICIPAL_ORDINANCE'
       ELSE 'OTHER' END AS violation_category
FROM (SELECT *, upper(regexp_replace(statute, '^\s+|\s+$', '', 'g')) AS s FROM ticket_exports)
