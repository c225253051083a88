SELECT badge, min(officer_display_name) AS officer_display_name, count(*) AS tickets,
  CAST(coalesce(sum(total_paid_amount), 0) AS DECIMAL(18,2)) AS revenue,
  count(*) FILTER (WHERE upper(regexp_replace(type, '^\s+|\s+$', '', 'g')) = 'M') AS moving,
  count(*) FILTER (WHERE upper(regexp_replace(type, '^\s+|\s+$', '', 'g')) = 'P') AS parking,
  CAST(round(CAST(coalesce(sum(total_paid_amount), 0) AS DECIMAL(30,10)) / count(*), 2) AS DECIMAL(18,2)) AS revenue_per_ticket,
  CAST(round(CAST(100 * count(*) FILTER (WHERE upper(regexp_replace(type, '^\s+|\s+$', '', 'g')) = 'M') AS DECIMAL(30,10)) / count(*), 1) AS DOUBLE) AS moving_pct
FROM {{court_filled}} WHERE badge IS NOT NULL GROUP BY badge
