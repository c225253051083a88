-- Tickets after both kinds of override, with the parking-role rule applied on the roster unit.
SELECT e.* EXCLUDE (type), e.type AS type_before,
  CASE WHEN flip THEN 'P' ELSE e.type END AS type, flip AS peo_rule_applied
FROM (SELECT e.*, coalesce(upper(regexp_replace(e.wg3, '^\s+|\s+$', '', 'g')) IN ('PEO', 'CLASS I') AND e.type = 'M', FALSE) AS flip
      FROM {{dated}} e) e
