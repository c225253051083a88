SELECT badge, count(*) AS ticket_rows, min(officer_name_raw) AS sample_name
FROM {{tickets}} WHERE badge IS NOT NULL AND badge NOT IN (SELECT badge FROM {{roster_dim}})
GROUP BY badge
