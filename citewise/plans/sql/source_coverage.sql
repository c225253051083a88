SELECT source_file, count(*) AS rows, count(DISTINCT ticket_number) AS distinct_tickets,
  count(ticket_number) - count(DISTINCT ticket_number) AS duplicates,
  min(issue_date) AS first_date, max(issue_date) AS last_date,
  coalesce(list_sort(list(DISTINCT year_month_key) FILTER (WHERE year_month_key <> 0)), []) AS months
FROM {{tickets}} GROUP BY source_file
