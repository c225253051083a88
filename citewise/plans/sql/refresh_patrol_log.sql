WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_number ORDER BY loaded_at DESC, source_file DESC, file_row DESC) AS rn
    FROM {{tickets}} WHERE ticket_number IS NOT NULL
  ) WHERE rn = 1
), log AS (
  SELECT *, regexp_replace(logged_number, '^\s+|\s+$', '', 'g') AS number
  FROM (SELECT * FROM patrol_log) AS p(log_id, log_date, log_time, logged_number, location, statute, dfr_operator, issuing_officer,
    logged_status, dfr_unit_id, oca, notes, violation_type, fine_amount)
), fits AS (
  SELECT log_id, t.ticket_number, t.status, t.fine_amount, count(*) OVER (PARTITION BY log_id, exact) AS n, exact
  FROM (
    SELECT log_id, ticket_number, true AS exact FROM log JOIN latest ON number = ticket_number
    UNION ALL
    SELECT log_id, ticket_number, false FROM log JOIN latest ON number = right(ticket_number, 6) AND log_date = issue_date
    WHERE number NOT IN (SELECT ticket_number FROM latest)
  ) JOIN latest t USING (ticket_number)
)
SELECT log_id, f.ticket_number, CASE WHEN f.log_id IS NOT NULL THEN 'FOUND' WHEN log_id IN (SELECT log_id FROM fits) THEN 'SEVERAL' ELSE 'NONE' END AS match,
  coalesce(word, f.status, logged_status) AS status, coalesce(f.fine_amount, log.fine_amount) AS fine_amount,
  coalesce(word, f.status, logged_status) IS DISTINCT FROM logged_status OR coalesce(f.fine_amount, log.fine_amount) IS DISTINCT FROM log.fine_amount AS changed
FROM log LEFT JOIN (SELECT * FROM fits WHERE n = 1) f USING (log_id)
LEFT JOIN (VALUES ('ACTI', 'Active'), ('VOID', 'Void'), ('DISM', 'Dismissed'), ('PAID', 'Paid'), ('GUIL', 'Guilty'), ('SUSP', 'Suspended')) w(code, word) ON code = f.status
