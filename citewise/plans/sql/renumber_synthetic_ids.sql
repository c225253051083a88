SELECT ticket_number, 'HIST_' || lpad(CAST(n AS VARCHAR), CAST(greatest(6, length(CAST(n AS VARCHAR))) AS INTEGER), '0') AS new_ticket_number
FROM (SELECT ticket_number, row_number() OVER (ORDER BY year_month_key, type, row_no) AS n FROM {{aggregates}})
