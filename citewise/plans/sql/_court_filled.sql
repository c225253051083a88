-- Court rows with org columns filled from the roster; the row's own name wins.
SELECT c.*,
  coalesce(c.officer_name_raw, r.display_name) AS officer_display_name,
  CASE WHEN r.badge IS NOT NULL THEN r.wg1 WHEN c.badge IS NOT NULL THEN 'UNKNOWN' END AS wg1,
  CASE WHEN r.badge IS NOT NULL THEN r.wg2 WHEN c.badge IS NOT NULL THEN 'UNKNOWN' END AS wg2,
  CASE WHEN r.badge IS NOT NULL THEN r.wg3 WHEN c.badge IS NOT NULL THEN 'UNKNOWN' END AS wg3,
  CASE WHEN r.badge IS NOT NULL THEN r.wg4 END AS wg4,
  r.badge IS NOT NULL AS assignment_found
FROM (
  SELECT c.*, CASE WHEN regexp_full_match(k, '[0-9]+') THEN lpad(k, CAST(greatest(4, length(k)) AS INTEGER), '0') END AS badge
  FROM (SELECT c.*, split_part(regexp_replace(c.badge_raw, '^\s+|\s+$', '', 'g'), '.', 1) AS k FROM {{court}} c) c
) c
LEFT JOIN {{roster_dim}} r ON c.badge = r.badge
