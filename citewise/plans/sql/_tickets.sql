-- Conformed e-ticket rows (all raw columns kept alongside the canonical ones).
SELECT
  e.* EXCLUDE (ticket_number, violation_description),
  e.ticket_number AS raw_ticket_number,
  e.violation_description AS raw_violation_description,
  nullif(regexp_replace(e.ticket_number, '^\s+|\s+$', '', 'g'), '') AS ticket_number,
  CASE WHEN regexp_full_match(oid, '[0-9]+') AND oid <> '0'
       THEN CASE WHEN length(oid) < 4 THEN lpad(oid, 4, '0') ELSE oid END END AS badge,
  nullif(concat_ws(' ',
    nullif(regexp_replace(e.officer_last_name, '^\s+|\s+$', '', 'g'), ''),
    nullif(regexp_replace(e.officer_first_name, '^\s+|\s+$', '', 'g'), ''),
    nullif(regexp_replace(e.officer_middle_initial, '^\s+|\s+$', '', 'g'), '')), '') AS officer_name_raw,
  issue_date,
  nullif(regexp_replace(e.statute, '^\s+|\s+$', '', 'g'), '') AS violation_number,
  nullif(regexp_replace(e.violation_description, '^\s+|\s+$', '', 'g'), '') AS violation_description,
  CASE WHEN upper(regexp_replace(e.case_type_code, '^\s+|\s+$', '', 'g')) IN ('M', 'P', 'C')
       THEN upper(regexp_replace(e.case_type_code, '^\s+|\s+$', '', 'g')) ELSE 'P' END AS type,
  nullif(upper(regexp_replace(e.case_status_code, '^\s+|\s+$', '', 'g')), '') AS status,
  CAST(nullif(regexp_extract(regexp_replace(e.penalty, '[$,\s]', '', 'g'), '([-+]?[0-9]*\.?[0-9]+)', 1), '') AS DECIMAL(18,2)) AS fine_amount,
  coalesce(CAST(year(issue_date) * 100 + month(issue_date) AS INTEGER), 0) AS year_month_key,
  CAST(1 AS BIGINT) AS ticket_count
FROM (
  SELECT x.*, coalesce(
      CASE WHEN regexp_full_match(vd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(vd, '%m/%d/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(vd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(vd, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(vd, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(vd, '%m-%d-%Y') AS DATE) END,
      CASE WHEN regexp_full_match(vd, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
           THEN CAST(try_strptime(substr(vd, 1, 6) || '20' || substr(vd, 7, 2), '%m/%d/%Y') AS DATE) END
    ) AS issue_date
  FROM (
    SELECT t.*, regexp_replace(t.officer_id, '^\s+|\s+$', '', 'g') AS oid,
           nullif(regexp_replace(t.violation_date, '^\s+|\s+$', '', 'g'), '') AS vd
    FROM ticket_exports t
  ) x
) e
