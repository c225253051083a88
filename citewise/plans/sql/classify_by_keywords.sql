SELECT source_file, file_row,
  CASE WHEN starts_with(s, '39:') THEN 'M'
       WHEN contains(d, 'PARK') OR contains(d, 'METER') OR contains(d, 'HANDICAP') OR contains(d, 'LOADING')
         OR contains(d, 'FIRE LANE') OR contains(d, 'STOPPING') OR contains(d, 'STANDING') THEN 'P'
       WHEN contains(d, 'GARBAGE') OR contains(d, 'TRASH') OR contains(d, 'DOG') OR contains(d, 'ANIMAL')
         OR contains(d, 'HOUSING') OR contains(d, 'URINAT') OR contains(d, 'NOISE') OR contains(d, 'LITTER')
         OR contains(d, 'ZONING') THEN 'C'
       ELSE 'P' END AS type
FROM (SELECT *, coalesce(upper(regexp_replace(statute, '^\s+|\s+$', '', 'g')), '') AS s,
             coalesce(upper(violation_description), '') AS d FROM ticket_exports)
