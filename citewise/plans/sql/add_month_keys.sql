SELECT source_file, file_row, CAST(year(issue_date) AS INTEGER) AS year, CAST(month(issue_date) AS INTEGER) AS month,
  year_month_key, strftime(issue_date, '%m-%y') AS month_year
FROM {{tickets}}
