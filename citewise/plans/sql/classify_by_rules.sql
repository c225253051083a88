SELECT source_file, file_row,
  CASE
    WHEN upper(regexp_replace(statute, '\s', '', 'g')) IN ('175-10G', '175-10.2(G)', '175-13.1(C)(1)') THEN 'P'
    WHEN regexp_matches(d, '(?i)(^|[^A-Za-z0-9_])(park|meter|handicap|loading|fire\s*lane|no\s*parking|stopping|standing|resident\s*permit|residential\s*permit|commercial\s*vehicle)([^A-Za-z0-9_]|$)') THEN 'P'
    WHEN regexp_matches(d, '(?i)(^|[^A-Za-z0-9_])(garbage|trash|dog|animal|housing|urinat|noise|property\s*maint|litter|code\s*enforcement|zoning)([^A-Za-z0-9_]|$)') THEN 'C'
    WHEN coalesce(regexp_matches(statute, '^\s*39:\s*[0-9]'), FALSE) THEN 'M'
    WHEN regexp_matches(d, '(?i)(^|[^A-Za-z0-9_])(speed|signal|stop\s*sign|lane\s*use|cell\s*phone|seat\s*belt|fail\s*to\s*yield|failure\s*to\s*yield|red\s*light)([^A-Za-z0-9_]|$)') THEN 'M'
    ELSE 'P' END AS type,
  CASE
    WHEN upper(regexp_replace(statute, '\s', '', 'g')) IN ('175-10G', '175-10.2(G)', '175-13.1(C)(1)') THEN 'ORD:PARKING_LIST'
    WHEN regexp_matches(d, '(?i)(^|[^A-Za-z0-9_])(park|meter|handicap|loading|fire\s*lane|no\s*parking|stopping|standing|resident\s*permit|residential\s*permit|commercial\s*vehicle)([^A-Za-z0-9_]|$)') THEN 'DESC:PARKING'
    WHEN regexp_matches(d, '(?i)(^|[^A-Za-z0-9_])(garbage|trash|dog|animal|housing|urinat|noise|property\s*maint|litter|code\s*enforcement|zoning)([^A-Za-z0-9_]|$)') THEN 'DESC:SPECIAL'
    WHEN coalesce(regexp_matches(statute, '^\s*39:\s*[0-9]'), FALSE) THEN 'CODE:TITLE39'
    WHEN regexp_matches(d, '(?i)(^|[^A-Za-z0-9_])(speed|signal|stop\s*sign|lane\s*use|cell\s*phone|seat\s*belt|fail\s*to\s*yield|failure\s*to\s*yield|red\s*light)([^A-Za-z0-9_]|$)') THEN 'DESC:MOVING'
    ELSE 'FALLBACK:PARKING' END AS classify_reason
FROM (SELECT *, coalesce(violation_description, '') AS d FROM ticket_exports)
