SELECT count(*) AS rows,
  count(*) FILTER (WHERE nullif(regexp_replace(badge_number, '^\s+|\s+$', '', 'g'), '') IS NULL) AS null_badges,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE nullif(regexp_replace(badge_number, '^\s+|\s+$', '', 'g'), '') IS NULL) / count(*) END AS null_badge_pct,
  count(*) < 50 AS too_few_rows,
  coalesce(100.0 * count(*) FILTER (WHERE nullif(regexp_replace(badge_number, '^\s+|\s+$', '', 'g'), '') IS NULL) / nullif(count(*), 0) > 10, FALSE) AS too_many_null_badges,
  TRUE AS has_required_columns
FROM roster
