SELECT year_month_key,
  CAST(sum(ticket_count) AS BIGINT) AS total_tickets,
  CAST(coalesce(sum(ticket_count) FILTER (WHERE type = 'M'), 0) AS BIGINT) AS moving,
  CAST(coalesce(sum(ticket_count) FILTER (WHERE type = 'P'), 0) AS BIGINT) AS parking,
  CAST(coalesce(sum(ticket_count) FILTER (WHERE type = 'C'), 0) AS BIGINT) AS special_complaints
FROM {{fact}} GROUP BY year_month_key
