SELECT count(*) AS total,
  count(*) FILTER (WHERE year_month_key = 202512) AS in_month,
  count(*) FILTER (WHERE upper(regexp_replace(wg2, '^\s+|\s+$', '', 'g')) = 'PATROL BUREAU') AS in_bureau,
  count(*) FILTER (WHERE type = 'M') AS of_type,
  count(*) FILTER (WHERE assignment_found) AS matched,
  count(*) FILTER (WHERE year_month_key = 202512 AND upper(regexp_replace(wg2, '^\s+|\s+$', '', 'g')) = 'PATROL BUREAU'
                    AND type = 'M' AND assignment_found) AS all_four
FROM {{enriched}}
