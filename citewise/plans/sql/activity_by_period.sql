SELECT CAST(date_trunc('month', issue_date) AS DATE) AS period_start, count(*) AS rows
FROM {{tickets}} WHERE issue_date IS NOT NULL GROUP BY 1
