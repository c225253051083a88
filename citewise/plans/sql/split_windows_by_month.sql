SELECT rule_id, badge, CAST(m AS DATE) AS month_start, greatest(date_start, CAST(m AS DATE)) AS part_start,
  least(e, CAST(last_day(m) AS DATE)) AS part_end, wg2, display_name
FROM (SELECT *, coalesce(date_end, DATE '2099-12-31') AS e FROM dated_overrides) w,
  LATERAL (SELECT unnest(generate_series(CAST(date_trunc('month', w.date_start) AS TIMESTAMP), CAST(date_trunc('month', w.e) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m)
