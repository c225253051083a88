SELECT badge, officer_display_name, wg2, wg3,
  count(ticket_number) FILTER (WHERE type = 'M') AS m, count(ticket_number) FILTER (WHERE type = 'P') AS p
FROM {{role_ruled}} WHERE badge IS NOT NULL GROUP BY ALL
