-- Roster name and note columns after unit submissions and conflict resolutions.
WITH base AS (
  SELECT ref_number, CASE WHEN regexp_full_match(k, '[0-9]+') THEN lpad(k, CAST(greatest(4, length(k)) AS INTEGER), '0') END AS badge,
    standard_name, proposed_display, conflict_resolution, special_notes
  FROM (SELECT r.*, split_part(regexp_replace(badge_number, '^\s+|\s+$', '', 'g'), '.', 1) AS k FROM roster r)
), sub AS (
  SELECT badge, arg_max(proposed_standard_name, submission_id) AS s_name, arg_max(proposed_display, submission_id) AS s_display,
    arg_max(conflict_resolution, submission_id) AS s_res, arg_max(special_notes, submission_id) AS s_notes
  FROM (SELECT s.*, CASE WHEN regexp_full_match(k, '[0-9]+') THEN lpad(k, CAST(greatest(4, length(k)) AS INTEGER), '0') END AS badge
        FROM (SELECT s.*, split_part(regexp_replace(current_badge, '^\s+|\s+$', '', 'g'), '.', 1) AS k FROM roster_submissions s) s)
  WHERE badge IS NOT NULL GROUP BY badge
), con AS (
  SELECT cbadge AS badge, arg_max(proposed_resolution, conflict_id) AS c_display, arg_max(resolution_method, conflict_id) AS c_method
  FROM (SELECT c.*, CASE WHEN regexp_full_match(k, '[0-9]+') THEN lpad(k, CAST(greatest(4, length(k)) AS INTEGER), '0') END AS cbadge
        FROM (SELECT c.*, split_part(regexp_replace(badge, '^\s+|\s+$', '', 'g'), '.', 1) AS k FROM roster_conflicts c) c)
  WHERE cbadge IS NOT NULL GROUP BY cbadge
)
SELECT b.ref_number, b.badge,
  CASE WHEN c.badge IS NOT NULL THEN b.standard_name WHEN s.badge IS NOT NULL THEN s.s_name ELSE b.standard_name END AS standard_name,
  CASE WHEN c.badge IS NOT NULL THEN c.c_display WHEN s.badge IS NOT NULL THEN s.s_display ELSE b.proposed_display END AS proposed_display,
  CASE WHEN c.badge IS NOT NULL THEN 'Yes' WHEN s.badge IS NOT NULL THEN s.s_res ELSE b.conflict_resolution END AS conflict_resolution,
  CASE WHEN c.badge IS NOT NULL THEN 'Conflict: ' || c.c_method WHEN s.badge IS NOT NULL THEN s.s_notes ELSE b.special_notes END AS special_notes,
  CASE WHEN c.badge IS NOT NULL THEN 'CONFLICT' WHEN s.badge IS NOT NULL THEN 'SUBMISSION' ELSE 'MASTER' END AS update_source
FROM base b LEFT JOIN sub s ON b.badge = s.badge LEFT JOIN con c ON b.badge = c.badge
WHERE b.badge IS NOT NULL
