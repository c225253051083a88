SELECT report_file, row_no,
  CASE WHEN b IS NOT NULL THEN lpad(b, CAST(greatest(4, length(b)) AS INTEGER), '0') END AS badge,
  CASE WHEN badge_raw IS NOT NULL THEN 'COLUMN' WHEN p1 IS NOT NULL THEN 'PATTERN1' WHEN p2 IS NOT NULL THEN 'PATTERN2'
       WHEN p3 IS NOT NULL THEN 'PATTERN3' ELSE 'NONE' END AS method
FROM (
  SELECT *, coalesce(badge_raw, p1, p2, p3) AS b FROM (
    SELECT report_file, row_no, badge_raw,
      nullif(regexp_extract(officer_name_raw, '#([0-9]{3,4})', 1), '') AS p1,
      nullif(regexp_extract(officer_name_raw, '\s([0-9]{3,4})$', 1), '') AS p2,
      nullif(regexp_extract(officer_name_raw, '([0-9]{4})', 1), '') AS p3
    FROM {{court}}))
