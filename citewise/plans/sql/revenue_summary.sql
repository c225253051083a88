WITH b AS (SELECT badge_raw, count(*) AS n FROM {{court}} WHERE badge_raw IS NOT NULL GROUP BY 1)
SELECT
  (SELECT badge_raw FROM b ORDER BY n DESC, badge_raw LIMIT 1) AS most_active_badge,
  (SELECT CASE WHEN count(*) > 0 THEN sum(n) / count(*) END FROM b) AS mean_tickets_per_officer,
  avg(CAST(total_paid_amount AS DOUBLE)) AS mean_revenue_per_ticket,
  max(total_paid_amount) AS max_revenue_per_ticket,
  CAST(sum(total_paid_amount) FILTER (WHERE status = 'ACTI') AS DECIMAL(18,2)) AS active_revenue,
  count(*) FILTER (WHERE ticket_number IS NULL) AS missing_ticket_numbers,
  count(*) FILTER (WHERE issue_date IS NULL) AS missing_dates,
  count(*) FILTER (WHERE total_paid_amount IS NULL) AS missing_amounts
FROM {{court}}
