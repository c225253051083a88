SELECT source_file, file_row, violation_date, issue_date,
  CASE WHEN issue_date IS NULL THEN NULL
       WHEN regexp_full_match(vd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'MM/dd/yyyy'
       WHEN regexp_full_match(vd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'yyyy-MM-dd'
       WHEN regexp_full_match(vd, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN 'MM-dd-yyyy'
       ELSE 'MM/dd/yy' END AS parsed_format
FROM {{tickets}}
