SELECT source_file, file_row, CAST(day(issue_date) AS INTEGER) AS day, CAST(quarter(issue_date) AS INTEGER) AS quarter,
  strftime(issue_date, '%B') AS month_name, strftime(issue_date, '%A') AS day_name,
  CAST(weekofyear(issue_date) AS INTEGER) AS iso_week, CAST(isodow(issue_date) AS INTEGER) AS weekday,
  isodow(issue_date) >= 6 AS is_weekend,
  CAST(year(issue_date - INTERVAL 6 MONTH) AS INTEGER) AS fiscal_year,
  CAST(quarter(issue_date - INTERVAL 6 MONTH) AS INTEGER) AS fiscal_quarter
FROM {{tickets}} WHERE issue_date IS NOT NULL
