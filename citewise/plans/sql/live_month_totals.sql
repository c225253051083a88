WITH placed AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_number ORDER BY loaded_at DESC NULLS LAST, source_file DESC, file_row DESC) AS place FROM {{tickets}}
)
SELECT year_month_key, type, status, count(*) AS tickets, CAST(sum(coalesce(fine_amount, 0)) AS DECIMAL(18,2)) AS fines
FROM placed WHERE ticket_number IS NULL OR place = 1
GROUP BY year_month_key, type, status
