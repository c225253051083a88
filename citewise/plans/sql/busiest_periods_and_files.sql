SELECT 'MONTH' AS kind, CAST(row_number() OVER (ORDER BY value DESC, year_month_key) AS INTEGER) AS rank,
  CAST(year_month_key AS VARCHAR) AS label, value
FROM (SELECT year_month_key, CAST(sum(ticket_count) AS BIGINT) AS value FROM {{fact}} GROUP BY 1
      ORDER BY value DESC, year_month_key LIMIT 5)
UNION ALL
SELECT 'FILE', CAST(row_number() OVER (ORDER BY count(*) DESC, source_file) AS INTEGER), source_file, count(*)
FROM ticket_exports GROUP BY source_file
