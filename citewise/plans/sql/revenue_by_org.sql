SELECT CAST(4 - bit_count(CAST(grouping(wg1, wg2, wg3, wg4) AS INTEGER)) AS INTEGER) AS level, wg1, wg2, wg3, wg4,
  CAST(coalesce(sum(total_paid_amount), 0) AS DECIMAL(18,2)) AS revenue, count(*) AS actions,
  CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round(CAST(coalesce(sum(total_paid_amount), 0) AS DECIMAL(30,10)) / count(*), 2) END AS DECIMAL(18,2)) AS revenue_per_action
FROM {{court_filled}} GROUP BY ROLLUP (wg1, wg2, wg3, wg4)
