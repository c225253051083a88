SELECT source_file, file_row, ticket_number, badge, officer_name_raw, issue_date, violation_number, type, status,
  coalesce(fine_amount, CAST(0 AS DECIMAL(18,2))) AS fine_amount,
  CASE WHEN regexp_full_match(cd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(cd, '%m/%d/%Y') AS DATE) END AS disposition_date,
  CAST(0 AS DECIMAL(18,2)) AS assessed_amount, CAST(0 AS DECIMAL(18,2)) AS cost_amount, CAST(0 AS DECIMAL(18,2)) AS misc_amount,
  CAST(0 AS DECIMAL(18,2)) AS total_paid_amount,
  regexp_replace(make_description, '^\s+|\s+$', '', 'g') AS vehicle_make,
  regexp_replace(plate, '^\s+|\s+$', '', 'g') AS plate,
  upper(regexp_replace(plate_state, '^\s+|\s+$', '', 'g')) AS state,
  parking_note AS comments,
  regexp_replace(jurisdiction_code, '^\s+|\s+$', '', 'g') AS ori
FROM (SELECT *, nullif(regexp_replace(court_date, '^\s+|\s+$', '', 'g'), '') AS cd FROM {{tickets}})
