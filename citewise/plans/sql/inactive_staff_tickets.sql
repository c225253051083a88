SELECT t.badge, r.display_name, r.inactive_reason, count(*) AS ticket_rows,
  min(t.issue_date) AS first_issue_date, max(t.issue_date) AS last_issue_date
FROM {{tickets}} t JOIN {{roster_dim}} r ON t.badge = r.badge
WHERE upper(regexp_replace(r.roster_status, '^\s+|\s+$', '', 'g')) = 'INACTIVE'
GROUP BY t.badge, r.display_name, r.inactive_reason
