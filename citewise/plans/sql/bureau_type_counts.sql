SELECT 'PATROL BUREAU' AS bureau, 202512 AS year_month_key,
  count(*) FILTER (WHERE type = 'M') AS moving, count(*) FILTER (WHERE type = 'P') AS parking,
  count(*) FILTER (WHERE type = 'M') + count(*) FILTER (WHERE type = 'P') AS combined
FROM {{dated_role_ruled}}
WHERE year_month_key = 202512 AND upper(regexp_replace(wg2, '^\s+|\s+$', '', 'g')) = 'PATROL BUREAU'
