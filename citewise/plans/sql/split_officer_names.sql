SELECT report_file, row_no,
  CASE WHEN ok THEN substr(toks[1], 1, 1) END AS initial,
  CASE WHEN ok THEN regexp_replace(toks[2], '\.+$', '') END AS last_name
FROM (
  SELECT *, v IS NOT NULL AND v <> '' AND len(toks) >= 2 AS ok FROM (
    SELECT *, string_split_regex(v, '\s+') AS toks FROM (
      SELECT report_file, row_no,
        regexp_replace(regexp_replace(regexp_replace(
          upper(regexp_replace(officer_name_raw, '^\s+|\s+$', '', 'g')),
          '^(P\.O\.|PO|SGT\.|SGT|LT\.|LT|DET\.|DET|CAPT\.|CAPT|PEO|SPO)(\s+|$)', ''),
          '\s*#[0-9]+$', ''), '^\s+|\s+$', '', 'g') AS v
      FROM {{court}})))
