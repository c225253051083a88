WITH rows_ AS (
  SELECT date_trunc('month', issue_date) AS month, loaded_at, ticket_number IS NULL OR
    row_number() OVER (PARTITION BY ticket_number ORDER BY loaded_at, source_file, file_row) = 1 AS kept
  FROM {{tickets}}
), reports AS (
  SELECT unnest(generate_series(date_trunc('month', min(loaded_at)) + INTERVAL 1 MONTH, date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS report
  FROM rows_
), months AS (
  SELECT report, lag(report) OVER (ORDER BY report) AS previous FROM reports
), covered AS (
  SELECT report, report - to_months(back) AS month, CASE WHEN back > 1 THEN previous END AS previous FROM months, range(1, 14) r(back)
)
SELECT CAST(report AS DATE) AS report_date, CAST(year(c.month) * 100 + month(c.month) AS INTEGER) AS year_month_key,
  count(r.month) AS tickets,
  CASE WHEN previous IS NOT NULL THEN count(r.month) FILTER (r.loaded_at < previous) END AS previous_tickets,
  count(r.month) FILTER (kept AND (previous IS NULL OR r.loaded_at >= previous)) AS new_tickets,
  count(r.month) FILTER (NOT kept AND (previous IS NULL OR r.loaded_at >= previous)) AS repeated_tickets
FROM covered c LEFT JOIN rows_ r ON r.month = c.month AND r.loaded_at < c.report
GROUP BY report, c.month, previous
