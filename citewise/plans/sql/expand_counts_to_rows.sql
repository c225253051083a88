SELECT 'HIST_' || CAST(year_month_key AS VARCHAR) || '_' || type || '_' || lpad(CAST(i AS VARCHAR), CAST(greatest(6, length(CAST(i AS VARCHAR))) AS INTEGER), '0') || '_' || CAST(row_no AS VARCHAR) AS ticket_number,
  make_date(year_month_key // 100, year_month_key % 100, 15) AS issue_date, type, CAST(1 AS BIGINT) AS ticket_count,
  'HISTORICAL_BACKFILL' AS etl_version
FROM {{aggregates}} a, LATERAL (SELECT unnest(range(1, a.ticket_count + 1)) AS i)
