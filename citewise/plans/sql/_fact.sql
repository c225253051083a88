-- Mixed-grain fact: dated ticket detail, plus one aggregate line per (month, type) where a month has no detail.
SELECT ticket_number, issue_date, year_month_key, type, ticket_count, FALSE AS is_aggregate, badge, source_file
FROM {{tickets}} WHERE issue_date IS NOT NULL
UNION ALL
SELECT ticket_number, issue_date, year_month_key, type, ticket_count, TRUE, CAST(NULL AS VARCHAR), source_file
FROM (
  SELECT a.*, row_number() OVER (PARTITION BY year_month_key, type ORDER BY row_no DESC) AS rn FROM {{aggregates}} a
) a
WHERE rn = 1 AND year_month_key NOT IN (
  SELECT DISTINCT year_month_key FROM {{tickets}} WHERE issue_date IS NOT NULL)
