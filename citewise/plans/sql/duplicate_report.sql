SELECT ticket_number, count(*) AS rows, count(*) - 1 AS surplus, list_sort(list(DISTINCT source_file)) AS files,
  count(DISTINCT issue_date) AS distinct_dates
FROM {{tickets}} WHERE ticket_number IS NOT NULL GROUP BY ticket_number HAVING count(*) > 1
