SELECT reason, count(*) AS row_count, count(DISTINCT nullif(regexp_replace(ticket_number, '^\s+|\s+$', '', 'g'), '')) AS ticket_count
FROM (SELECT *, CASE WHEN t = '9999' THEN 'CIVILIAN'
                     WHEN t IS NULL OR t = '' OR lower(t) = 'nan' OR t IN ('0', '0000') OR length(t) > 6 THEN 'INVALID'
                     ELSE 'KEPT' END AS reason
      FROM (SELECT *, regexp_replace(officer_id, '^\s+|\s+$', '', 'g') AS t FROM ticket_exports))
GROUP BY reason
