-- Weighted aggregate rows from valid monthly summary lines.
SELECT
  'HIST_AGG_' || CAST(ym AS VARCHAR) || '_' || t || '_' || CAST(row_no AS VARCHAR) AS ticket_number,
  make_date(2000 + CAST(substr(month_label, 4, 2) AS INTEGER), CAST(substr(month_label, 1, 2) AS INTEGER), 1) AS issue_date,
  ym AS year_month_key, t AS type, CAST(ticket_count AS BIGINT) AS ticket_count, TRUE AS is_aggregate,
  'AGGREGATE' AS team, 'AGGREGATE' AS wg2, 'MULTIPLE OFFICERS' AS officer_display_name,
  'HISTORICAL_SUMMARY' AS etl_version,
  CASE t WHEN 'M' THEN '39:4-85' WHEN 'P' THEN '175-10' ELSE 'MUNICIPAL' END AS violation_number,
  summary_file AS source_file, row_no
FROM (
  SELECT m.*, upper(regexp_replace(type_label, '^\s+|\s+$', '', 'g')) AS t,
    CASE WHEN regexp_full_match(month_label, '(0[1-9]|1[0-2])-[0-9]{2}')
      THEN CAST((2000 + CAST(substr(month_label, 4, 2) AS INTEGER)) * 100 + CAST(substr(month_label, 1, 2) AS INTEGER) AS INTEGER) END AS ym
  FROM monthly_totals m
) WHERE t IN ('M', 'P', 'C') AND ym IS NOT NULL AND ticket_count > 0
