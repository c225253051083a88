WITH m AS (
  SELECT CAST(year(issue_date) AS INTEGER) AS year, CAST(month(issue_date) AS INTEGER) AS month, CAST(sum(ticket_count) AS BIGINT) AS total
  FROM {{fact}} WHERE issue_date IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT month, CAST(row_number() OVER (ORDER BY sum(total) DESC, month) AS INTEGER) AS peak_rank FROM m GROUP BY month
)
SELECT m.year, m.month, m.total, y.total AS prior_year_total,
  CASE WHEN y.total > 0 THEN 100.0 * (m.total - y.total) / y.total END AS growth_pct,
  CASE WHEN p.peak_rank <= 3 THEN p.peak_rank END AS peak_rank,
  avg(m.total) OVER (PARTITION BY m.year, (m.month + 2) // 3) AS quarter_avg
FROM m LEFT JOIN m y ON y.year = m.year - 1 AND y.month = m.month LEFT JOIN p ON p.month = m.month
