WITH a AS (
  SELECT * FROM {{dated_role_ruled}}
  WHERE type = 'M' AND issue_date IS NOT NULL
    AND nullif(regexp_replace(wg2, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
    AND upper(regexp_replace(wg2, '^\s+|\s+$', '', 'g')) <> 'AGGREGATE'
    AND nullif(regexp_replace(officer_display_name, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
    AND NOT starts_with(officer_display_name, 'UNKNOWN') AND officer_display_name <> 'MULTIPLE OFFICERS'
), g AS (
  SELECT badge, officer_display_name, wg2, year_month_key, count(*) AS tickets
  FROM a WHERE year_month_key = (SELECT max(year_month_key) FROM a)
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, badge, officer_display_name, wg2) AS INTEGER) AS rank,
  badge, officer_display_name, wg2, year_month_key, tickets
FROM g ORDER BY rank LIMIT 5
