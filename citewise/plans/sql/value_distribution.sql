SELECT value, rows, tickets, 100.0 * tickets / sum(tickets) OVER () AS share_pct FROM (
  SELECT CAST(type AS VARCHAR) AS value, count(*) AS rows, CAST(sum(ticket_count) AS BIGINT) AS tickets
  FROM {{fact}} GROUP BY 1)
