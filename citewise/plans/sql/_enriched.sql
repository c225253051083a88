-- Tickets left-joined to the roster on canonical badge.
SELECT t.*,
  r.badge IS NOT NULL AS assignment_found,
  r.display_name AS roster_display_name,
  r.title, r.team, r.wg1,
  CASE WHEN r.wg2 = 'SAFE STREETS OPERATIONS CONTROL CENTER' THEN 'SSOCC' ELSE r.wg2 END AS wg2,
  r.wg3, r.wg4, r.wg5, r.roster_status, r.inactive_reason,
  coalesce(r.display_name, 'UNKNOWN - ' || coalesce(t.badge, '')) AS officer_display_name,
  CASE WHEN starts_with(coalesce(r.display_name, 'UNKNOWN - ' || coalesce(t.badge, '')), 'UNKNOWN') THEN 'NO_MATCH'
       ELSE 'DIRECT_BADGE' END AS officer_match_quality
FROM {{tickets}} t LEFT JOIN {{roster_dim}} r ON t.badge = r.badge
