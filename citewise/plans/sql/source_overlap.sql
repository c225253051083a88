SELECT source_file, year_month_key, count(*) AS rows, count(DISTINCT ticket_number) AS distinct_numbers
FROM {{tickets}}
WHERE ticket_number IN (SELECT ticket_number FROM {{court}} WHERE ticket_number IS NOT NULL)
GROUP BY source_file, year_month_key
