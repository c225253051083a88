SELECT 'COURT' AS source, report_file AS origin, row_no AS origin_row, ticket_number,
  CASE WHEN regexp_full_match(k, '[0-9]+') THEN lpad(k, CAST(greatest(4, length(k)) AS INTEGER), '0') END AS badge,
  issue_date, upper(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS type
FROM (SELECT c.*, split_part(regexp_replace(badge_raw, '^\s+|\s+$', '', 'g'), '.', 1) AS k FROM {{court}} c)
WHERE issue_date >= DATE '2024-12-01' AND issue_date < DATE '2026-01-01' AND issue_date < DATE '2025-03-01'
UNION ALL
SELECT 'ETICKET', source_file, file_row, ticket_number, badge, issue_date, type FROM {{tickets}}
WHERE issue_date >= DATE '2024-12-01' AND issue_date < DATE '2026-01-01' AND issue_date >= DATE '2025-03-01'
