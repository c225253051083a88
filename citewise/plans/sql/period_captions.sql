WITH m AS (
  SELECT type, year_month_key, CAST(sum(ticket_count) AS BIGINT) AS total FROM {{fact}}
  WHERE type IN ('M', 'P', 'C') GROUP BY ALL
), l AS (SELECT type, arg_max(year_month_key, year_month_key) AS k, arg_max(total, year_month_key) AS total FROM m GROUP BY type)
SELECT type, k AS latest_month_key, total,
  strftime(make_date(k // 100, k % 100, 1), '%B %Y') || ': ' || format('{:,}', total) AS caption
FROM l
