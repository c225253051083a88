WITH months AS (
  SELECT CAST(year(m) * 100 + month(m) AS INTEGER) AS year_month_key
  FROM range(DATE '2024-12-01', DATE '2026-01-01', INTERVAL 1 MONTH) r(m)
), c AS (
  SELECT m.year_month_key,
    (SELECT count(*) FROM {{tickets}} t WHERE t.year_month_key = m.year_month_key) AS detail_rows,
    CAST(coalesce((SELECT sum(ticket_count) FROM {{aggregates}} a WHERE a.year_month_key = m.year_month_key), 0) AS BIGINT) AS aggregate_tickets
  FROM months m
)
SELECT year_month_key, detail_rows, aggregate_tickets, detail_rows > 0 OR aggregate_tickets > 0 AS has_data,
  bool_and(detail_rows > 0 OR aggregate_tickets > 0) OVER () AS all_present
FROM c
