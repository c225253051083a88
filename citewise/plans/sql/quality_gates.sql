WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_number ORDER BY loaded_at, source_file, file_row) AS rn FROM {{enriched}}
  ) WHERE ticket_number IS NULL OR rn = 1
), a AS (
  SELECT CAST(count(*) AS DOUBLE) AS not_empty,
    CAST(count(*) FILTER (WHERE ticket_number IS NULL) AS DOUBLE) AS null_tickets,
    CAST(count(ticket_number) - count(DISTINCT ticket_number) AS DOUBLE) AS duplicate_tickets,
    CAST(count(*) FILTER (WHERE issue_date IS NULL) AS DOUBLE) AS null_dates,
    CAST(count(*) FILTER (WHERE issue_date > DATE '2026-03-01') AS DOUBLE) AS future_dates,
    CAST(count(*) FILTER (WHERE badge IS NOT NULL AND length(badge) <> 4) AS DOUBLE) AS bad_badge_length,
    coalesce(100.0 * avg(CAST(assignment_found AS INTEGER)), 0.0) AS match_rate,
    CAST(count(*) FILTER (WHERE fine_amount < 0) AS DOUBLE) AS negative_fines
  FROM d
)
SELECT 'not_empty' AS "check", not_empty AS value, not_empty > 0 AS passed FROM a
UNION ALL SELECT 'null_tickets', null_tickets, null_tickets = 0 FROM a
UNION ALL SELECT 'duplicate_tickets', duplicate_tickets, duplicate_tickets = 0 FROM a
UNION ALL SELECT 'null_dates', null_dates, null_dates = 0 FROM a
UNION ALL SELECT 'future_dates', future_dates, future_dates = 0 FROM a
UNION ALL SELECT 'bad_badge_length', bad_badge_length, bad_badge_length = 0 FROM a
UNION ALL SELECT 'match_rate', match_rate, match_rate > 85 FROM a
UNION ALL SELECT 'negative_fines', negative_fines, negative_fines = 0 FROM a
