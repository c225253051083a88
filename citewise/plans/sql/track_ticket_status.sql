WITH seen AS (
  SELECT ticket_number, status, fine_amount, loaded_at, row_number() OVER (PARTITION BY ticket_number ORDER BY loaded_at, source_file, file_row) AS place
  FROM {{tickets}} WHERE ticket_number IS NOT NULL
), last AS (
  SELECT ticket_number, arg_min(status, place) FILTER (status IS NOT NULL) AS first_status, arg_max(status, place) FILTER (status IS NOT NULL) AS last_status,
    arg_max(fine_amount, place) FILTER (fine_amount IS NOT NULL) AS fine, min(loaded_at) AS first_seen, max(loaded_at) AS last_seen, count(*) AS rows_seen
  FROM seen GROUP BY ticket_number
), changed AS (
  SELECT ticket_number, max(place) AS place FROM seen JOIN last USING (ticket_number) WHERE status <> last_status GROUP BY ticket_number
)
SELECT l.ticket_number, first_status, last_status AS status,
  (SELECT min(s.loaded_at) FROM seen s WHERE s.ticket_number = l.ticket_number AND s.status = last_status AND s.place > coalesce(c.place, 0)) AS status_since,
  fine AS fine_amount, first_seen, last_seen, rows_seen
FROM last l LEFT JOIN changed c ON c.ticket_number = l.ticket_number
