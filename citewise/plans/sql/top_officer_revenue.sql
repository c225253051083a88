SELECT badge, tickets, revenue FROM (
  SELECT badge, count(*) AS tickets, CAST(coalesce(sum(total_paid_amount), 0) AS DECIMAL(18,2)) AS revenue
  FROM {{court_filled}} WHERE badge IS NOT NULL GROUP BY badge
) ORDER BY tickets DESC, badge LIMIT 1
