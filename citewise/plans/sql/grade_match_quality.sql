SELECT match_rate, badge_rate, completeness,
  CASE WHEN match_rate >= 80 AND completeness >= 70 THEN 'EXCELLENT' WHEN match_rate >= 60 AND completeness >= 50 THEN 'GOOD'
       WHEN match_rate >= 40 AND completeness >= 30 THEN 'FAIR' ELSE 'POOR' END AS grade
FROM (SELECT 100.0 * avg(CAST(assignment_found AS INTEGER)) AS match_rate, 100.0 * avg(CAST(badge IS NOT NULL AS INTEGER)) AS badge_rate,
  100.0 * avg((CAST(ticket_number IS NOT NULL AS INTEGER) + CAST(issue_date IS NOT NULL AS INTEGER) + CAST(violation_number IS NOT NULL AS INTEGER)) / 3.0) AS completeness
  FROM {{enriched}})
