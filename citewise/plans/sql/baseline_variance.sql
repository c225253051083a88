WITH months AS (
  SELECT CAST(year(m) * 100 + month(m) AS INTEGER) AS year_month_key
  FROM range(DATE '2024-12-01', DATE '2026-01-01', INTERVAL 1 MONTH) r(m)
), a AS (
  SELECT m.year_month_key, CAST(coalesce(sum(f.ticket_count), 0) AS BIGINT) AS actual
  FROM months m LEFT JOIN {{fact}} f USING (year_month_key) GROUP BY m.year_month_key
), b AS (SELECT *, CAST(floor(sum(actual) OVER () / 13) AS BIGINT) AS baseline FROM a)
SELECT year_month_key, actual, baseline, actual - baseline AS diff,
  CASE WHEN baseline <> 0 THEN 100.0 * (actual - baseline) / baseline END AS diff_pct,
  CASE WHEN actual - baseline > 1000 THEN '+++' WHEN actual - baseline > 500 THEN '++' WHEN actual - baseline > 0 THEN '+'
       WHEN actual - baseline < 0 THEN '-' ELSE '=' END AS marker,
  CASE WHEN abs(actual - baseline) <= 200 THEN 'OK' WHEN actual - baseline > 0 THEN 'HIGH' ELSE 'LOW' END AS status,
  CAST(CASE WHEN actual - baseline > 500 THEN actual - baseline - 500 ELSE 0 END AS BIGINT) AS excess
FROM b
