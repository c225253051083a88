SELECT badge, list_sort(list(DISTINCT name)) AS names, CAST(count(DISTINCT name) AS INTEGER) AS name_count
FROM (
  SELECT CASE WHEN regexp_full_match(k, '[0-9]+') THEN lpad(k, CAST(greatest(4, length(k)) AS INTEGER), '0') END AS badge,
    regexp_replace(coalesce(nullif(regexp_replace(proposed_display, '^\s+|\s+$', '', 'g'), ''), standard_name), '^\s+|\s+$', '', 'g') AS name
  FROM (SELECT r.*, split_part(regexp_replace(badge_number, '^\s+|\s+$', '', 'g'), '.', 1) AS k FROM roster r)
) WHERE badge IS NOT NULL AND name IS NOT NULL
GROUP BY badge HAVING count(DISTINCT name) > 1
