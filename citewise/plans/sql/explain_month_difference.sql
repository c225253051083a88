-- Level by level from officers up: what listed groups don't account for is left to the group around them.
WITH g3 AS (
  SELECT wg2, type, badge, count(*) FILTER (year_month_key = 202512) AS t, count(*) FILTER (year_month_key = 202412) AS b, t - b AS own
  FROM {{dated_role_ruled}} WHERE year_month_key IN (202512, 202412) GROUP BY wg2, type, badge
), least AS (SELECT coalesce(sum(b), 0) * 0.01 AS n FROM g3),
g2 AS (
  SELECT wg2, type, sum(t) AS t, sum(b) AS b, sum(CASE WHEN abs(own) < (SELECT n FROM least) THEN own ELSE 0 END) AS own FROM g3 GROUP BY wg2, type
), g1 AS (
  SELECT wg2, sum(t) AS t, sum(b) AS b, sum(CASE WHEN abs(own) < (SELECT n FROM least) THEN own ELSE 0 END) AS own FROM g2 GROUP BY wg2
), g0 AS (
  SELECT sum(t) AS t, sum(b) AS b, sum(CASE WHEN abs(own) < (SELECT n FROM least) THEN own ELSE 0 END) AS own FROM g1
), every AS (
  SELECT 3 AS level, * FROM g3
  UNION ALL SELECT 2, wg2, type, NULL, t, b, own FROM g2
  UNION ALL SELECT 1, wg2, NULL, NULL, t, b, own FROM g1
  UNION ALL SELECT 0, NULL, NULL, NULL, coalesce(t, 0), coalesce(b, 0), coalesce(own, 0) FROM g0
)
SELECT level, wg2, type, badge, CAST(t AS BIGINT) AS tickets, CAST(b AS BIGINT) AS base_tickets,
  CAST(t - b AS BIGINT) AS difference, CAST(own AS BIGINT) AS own_part
FROM every WHERE level = 0 OR abs(own) >= (SELECT n FROM least)
