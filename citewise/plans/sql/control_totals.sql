SELECT e.type, e.expected, CAST(coalesce(sum(f.ticket_count), 0) AS BIGINT) AS actual,
  CAST(coalesce(sum(f.ticket_count), 0) AS BIGINT) - e.expected AS difference,
  CAST(coalesce(sum(f.ticket_count), 0) AS BIGINT) - e.expected = 0 AS passed
FROM (VALUES ('M', CAST(565 AS BIGINT)), ('P', 3000), ('C', 40)) e(type, expected)
LEFT JOIN {{fact}} f ON f.type = e.type GROUP BY e.type, e.expected
