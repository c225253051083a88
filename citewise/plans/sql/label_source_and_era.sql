SELECT ticket_number, CASE WHEN is_aggregate THEN 'Historical Summary' ELSE 'E-Ticket' END AS source_label,
  CASE WHEN issue_date < DATE '2025-03-01' THEN 'Pre-Cutover' ELSE 'Post-Cutover' END AS era,
  (NOT is_aggregate AND badge IS NOT NULL) AS has_officer_detail
FROM {{fact}}
