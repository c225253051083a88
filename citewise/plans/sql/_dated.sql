-- Attributed tickets after static and then dated overrides.
SELECT e.* EXCLUDE (officer_display_name, wg2),
  coalesce(o.rule_name, e.officer_display_name) AS officer_display_name,
  coalesce(o.rule_wg2, e.wg2) AS wg2,
  (o.rule_name IS NOT NULL OR o.rule_wg2 IS NOT NULL) AS dated_rule_applied
FROM {{overridden}} e
LEFT JOIN (
  SELECT x.source_file, x.file_row,
    arg_max(x.display_name, struct_pack(p := x.priority, r := x.rule_id)) FILTER (WHERE x.display_name IS NOT NULL) AS rule_name,
    arg_max(x.wg2, struct_pack(p := x.priority, r := x.rule_id)) FILTER (WHERE x.wg2 IS NOT NULL) AS rule_wg2
  FROM (
    SELECT t.source_file, t.file_row, d.*
    FROM {{tickets}} t
    JOIN dated_overrides d
      ON t.badge = lpad(regexp_replace(d.badge, '^\s+|\s+$', '', 'g'),
                        CAST(greatest(4, length(regexp_replace(d.badge, '^\s+|\s+$', '', 'g'))) AS INTEGER), '0')
     AND t.issue_date >= d.date_start AND (d.date_end IS NULL OR t.issue_date <= d.date_end)
  ) x
  GROUP BY x.source_file, x.file_row
) o USING (source_file, file_row)
