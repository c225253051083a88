-- Attributed tickets after static overrides: per column the strongest applicable rule that sets a value.
SELECT e.* EXCLUDE (officer_display_name, wg2),
  coalesce(o.rule_name, e.officer_display_name) AS officer_display_name,
  coalesce(o.rule_wg2, e.wg2) AS wg2,
  (o.rule_name IS NOT NULL OR o.rule_wg2 IS NOT NULL) AS static_rule_applied
FROM {{enriched}} e
LEFT JOIN (
  SELECT x.source_file, x.file_row,
    arg_max(x.display_name, struct_pack(p := x.priority, r := x.rule_id)) FILTER (WHERE x.display_name IS NOT NULL) AS rule_name,
    arg_max(x.wg2, struct_pack(p := x.priority, r := x.rule_id)) FILTER (WHERE x.wg2 IS NOT NULL) AS rule_wg2
  FROM (
    SELECT t.source_file, t.file_row, s.*
    FROM {{tickets}} t
    JOIN static_overrides s
      ON t.badge = lpad(regexp_replace(s.badge, '^\s+|\s+$', '', 'g'),
                        CAST(greatest(4, length(regexp_replace(s.badge, '^\s+|\s+$', '', 'g'))) AS INTEGER), '0')
    WHERE s.condition_column IS NULL
       OR coalesce(contains(upper(CASE lower(s.condition_column)
            WHEN 'violation_description' THEN t.violation_description
            WHEN 'violation_number' THEN t.violation_number
            WHEN 'ticket_number' THEN t.ticket_number
            WHEN 'officer_name_raw' THEN t.officer_name_raw
            WHEN 'status' THEN t.status
            WHEN 'type' THEN t.type
            WHEN 'badge' THEN t.badge
            WHEN 'issue_date' THEN CAST(t.issue_date AS VARCHAR)
            WHEN 'fine_amount' THEN CAST(t.fine_amount AS VARCHAR)
            WHEN 'file_row' THEN CAST(t.file_row AS VARCHAR)
            WHEN 'year_month_key' THEN CAST(t.year_month_key AS VARCHAR)
            WHEN 'ticket_count' THEN CAST(t.ticket_count AS VARCHAR)
            WHEN 'source_file' THEN t.source_file END), upper(s.condition_contains)), FALSE)
  ) x
  GROUP BY x.source_file, x.file_row
) o USING (source_file, file_row)
