SELECT t.type,
  CAST(coalesce(sum(f.ticket_count) FILTER (WHERE f.issue_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-20'), 0) AS BIGINT) AS current_month,
  CAST(coalesce(sum(f.ticket_count) FILTER (WHERE f.issue_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-20'), 0) AS BIGINT) AS previous_month
FROM (VALUES ('M'), ('P'), ('C')) t(type) LEFT JOIN {{fact}} f ON f.type = t.type
GROUP BY t.type
