SELECT type, rank, badge, tickets FROM (
  SELECT type, CAST(row_number() OVER (PARTITION BY type ORDER BY count(*) DESC, badge) AS INTEGER) AS rank, badge, count(*) AS tickets
  FROM {{role_ruled}}
  WHERE issue_date >= DATE '2024-12-01' AND issue_date < DATE '2026-01-01'
    AND upper(regexp_replace(wg2, '^\s+|\s+$', '', 'g')) = 'PATROL BUREAU' AND badge IS NOT NULL AND type IN ('M', 'P')
  GROUP BY type, badge
) WHERE rank <= 10
