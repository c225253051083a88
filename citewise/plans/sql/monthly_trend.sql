SELECT year_month_key, is_aggregate, CAST(sum(ticket_count) AS BIGINT) AS total,
  strftime(make_date(year_month_key // 100, year_month_key % 100, 1), '%b %Y') AS period_label
FROM {{fact}}
WHERE type = 'M' AND issue_date >= DATE '2024-12-01' AND issue_date < DATE '2026-01-01'
GROUP BY year_month_key, is_aggregate
