SELECT source_file, min(issue_date) AS first_date, max(issue_date) AS last_date,
  count(*) FILTER (WHERE issue_date IS NULL) AS null_dates,
  count(*) FILTER (WHERE issue_date IS NOT NULL AND NOT (issue_date >= DATE '2024-12-01' AND issue_date < DATE '2026-01-01')) AS outside_window,
  count(*) FILTER (WHERE issue_date IS NOT NULL AND NOT coalesce(strftime(issue_date, '%Y_%m') =
     CASE WHEN regexp_matches(regexp_extract(source_file, '([^/]*)$', 1), '^[0-9]{4}_[0-9]{2}_eticket_export')
          THEN substr(regexp_extract(source_file, '([^/]*)$', 1), 1, 7) END, FALSE)) AS outside_file_month
FROM {{tickets}} GROUP BY source_file
