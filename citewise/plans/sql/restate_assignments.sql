SELECT o.source_file, o.file_row, o.badge,
  CASE WHEN r.badge IS NOT NULL THEN r.display_name ELSE o.officer_display_name END AS officer_display_name,
  CASE WHEN r.badge IS NOT NULL THEN r.wg2 ELSE o.wg2 END AS wg2,
  r.badge IS NOT NULL AND o.wg2 IS DISTINCT FROM r.wg2 AS corrected
FROM {{overridden}} o LEFT JOIN {{roster_dim}} r ON o.badge = r.badge
WHERE o.year_month_key = 202512
