WITH g AS (
  SELECT upper(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS type, count(*) AS actions, count(DISTINCT badge) AS officers,
    CAST(coalesce(sum(fine_amount), 0) AS DECIMAL(18,2)) AS total_fine
  FROM {{court_filled}} WHERE upper(regexp_replace(wg2, '^\s+|\s+$', '', 'g')) = 'TRAFFIC BUREAU' GROUP BY 1
)
SELECT type, actions, officers, total_fine, CAST(total_fine AS DOUBLE) / actions AS avg_fine,
  CASE WHEN officers > 0 THEN CAST(total_fine AS DOUBLE) / officers END AS fine_per_officer,
  CAST(sum(actions) OVER () AS BIGINT) AS bureau_actions, CAST(sum(total_fine) OVER () AS DECIMAL(18,2)) AS bureau_total_fine
FROM g
