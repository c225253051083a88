-- Typed court report rows between each file's header and its footers.
SELECT report_file, row_no,
  nullif(regexp_replace(cells[1], '^\s+|\s+$', '', 'g'), '') AS badge_raw,
  nullif(regexp_replace(cells[2], '^\s+|\s+$', '', 'g'), '') AS officer_name_raw,
  nullif(regexp_replace(cells[3], '^\s+|\s+$', '', 'g'), '') AS ori,
  nullif(regexp_replace(cells[4], '^\s+|\s+$', '', 'g'), '') AS ticket_number,
  CAST(try_strptime(nullif(regexp_replace(cells[5], '^\s+|\s+$', '', 'g'), ''), '%m/%d/%Y') AS DATE) AS issue_date,
  nullif(regexp_replace(cells[6], '^\s+|\s+$', '', 'g'), '') AS violation_number,
  nullif(regexp_replace(cells[7], '^\s+|\s+$', '', 'g'), '') AS type,
  nullif(regexp_replace(cells[8], '^\s+|\s+$', '', 'g'), '') AS status,
  CAST(try_strptime(nullif(regexp_replace(cells[9], '^\s+|\s+$', '', 'g'), ''), '%m/%d/%Y') AS DATE) AS disposition_date,
  nullif(regexp_replace(cells[10], '^\s+|\s+$', '', 'g'), '') AS find_cd,
  CAST(try_strptime(nullif(regexp_replace(cells[11], '^\s+|\s+$', '', 'g'), ''), '%m/%d/%Y') AS DATE) AS payment_date,
  TRY_CAST(regexp_replace(nullif(regexp_replace(cells[12], '^\s+|\s+$', '', 'g'), ''), '[$,]', '', 'g') AS DECIMAL(18,2)) AS assessed_amount,
  TRY_CAST(regexp_replace(nullif(regexp_replace(cells[13], '^\s+|\s+$', '', 'g'), ''), '[$,]', '', 'g') AS DECIMAL(18,2)) AS fine_amount,
  TRY_CAST(regexp_replace(nullif(regexp_replace(cells[14], '^\s+|\s+$', '', 'g'), ''), '[$,]', '', 'g') AS DECIMAL(18,2)) AS cost_amount,
  TRY_CAST(regexp_replace(nullif(regexp_replace(cells[15], '^\s+|\s+$', '', 'g'), ''), '[$,]', '', 'g') AS DECIMAL(18,2)) AS misc_amount,
  TRY_CAST(regexp_replace(nullif(regexp_replace(cells[16], '^\s+|\s+$', '', 'g'), ''), '[$,]', '', 'g') AS DECIMAL(18,2)) AS total_paid_amount,
  TRY_CAST(regexp_replace(nullif(regexp_replace(cells[17], '^\s+|\s+$', '', 'g'), ''), '[$,]', '', 'g') AS DECIMAL(18,2)) AS city_cost_amount
FROM (
  SELECT c.*, h.header_row, h.header_cells
  FROM court_report_cells c
  JOIN (
    SELECT report_file, min(row_no) AS header_row, arg_min(cells, row_no) AS header_cells
    FROM court_report_cells
    WHERE len(list_filter(cells, lambda x: coalesce(
        upper(regexp_replace(regexp_replace(x, '\r\n|\r|\n', ' ', 'g'), '^\s+|\s+$', '', 'g')) LIKE 'OFFICER%'
        OR upper(regexp_replace(regexp_replace(x, '\r\n|\r|\n', ' ', 'g'), '^\s+|\s+$', '', 'g')) LIKE 'TICKET%'
        OR upper(regexp_replace(regexp_replace(x, '\r\n|\r|\n', ' ', 'g'), '^\s+|\s+$', '', 'g')) LIKE 'ISSUE DATE%', FALSE))) > 0
    GROUP BY report_file
  ) h USING (report_file)
) d
WHERE row_no > header_row
  AND NOT (cells = header_cells)
  AND NOT coalesce(contains(cells[1], 'TOTAL'), FALSE)
  AND NOT coalesce(contains(cells[1], 'Run Date') OR contains(cells[1], 'PROG'), FALSE)
  AND NOT coalesce(contains(cells[2], 'Run Date') OR contains(cells[2], 'PROG'), FALSE)
