-- One roster line per canonical badge: the smallest ref_number.
SELECT * EXCLUDE (rn) FROM (
  SELECT
    CASE WHEN regexp_full_match(k, '[0-9]+') THEN CASE WHEN length(k) < 4 THEN lpad(k, 4, '0') ELSE k END END AS badge,
    ref_number,
    regexp_replace(coalesce(nullif(regexp_replace(proposed_display, '^\s+|\s+$', '', 'g'), ''), standard_name), '^\s+|\s+$', '', 'g') AS display_name,
    title, first_name, regexp_replace(last_name, '^\s+|\s+$', '', 'g') AS last_name,
    team, wg1, wg2, wg3, wg4, wg5, poss_contract_type,
    upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS roster_status,
    inactive_reason,
    row_number() OVER (PARTITION BY
      CASE WHEN regexp_full_match(k, '[0-9]+') THEN CASE WHEN length(k) < 4 THEN lpad(k, 4, '0') ELSE k END END
      ORDER BY ref_number) AS rn
  FROM (SELECT r.*, split_part(regexp_replace(badge_number, '^\s+|\s+$', '', 'g'), '.', 1) AS k FROM roster r) r
) WHERE badge IS NOT NULL AND rn = 1
