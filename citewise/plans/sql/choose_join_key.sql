WITH k AS (
  SELECT regexp_replace(officer_id, '^\s+|\s+$', '', 'g') AS raw,
    CASE WHEN regexp_full_match(nullif(ltrim(split_part(regexp_replace(officer_id, '^\s+|\s+$', '', 'g'), '.', 1), '0'), ''), '[0-9]+')
         THEN nullif(ltrim(split_part(regexp_replace(officer_id, '^\s+|\s+$', '', 'g'), '.', 1), '0'), '') END AS num
  FROM ticket_exports
), r AS (
  SELECT regexp_replace(badge_number, '^\s+|\s+$', '', 'g') AS raw,
    CASE WHEN regexp_full_match(nullif(ltrim(split_part(regexp_replace(badge_number, '^\s+|\s+$', '', 'g'), '.', 1), '0'), ''), '[0-9]+')
         THEN nullif(ltrim(split_part(regexp_replace(badge_number, '^\s+|\s+$', '', 'g'), '.', 1), '0'), '') END AS num
  FROM roster
), s AS (
  SELECT 'RAW' AS strategy, count(*) FILTER (WHERE raw IN (SELECT raw FROM r WHERE raw IS NOT NULL)) AS matched_rows, count(*) AS total_rows, 2 AS tie FROM k
  UNION ALL
  SELECT 'NUMERIC', count(*) FILTER (WHERE num IN (SELECT num FROM r WHERE num IS NOT NULL)), count(*), 1 FROM k
  UNION ALL
  SELECT 'PADDED', count(*) FILTER (WHERE lpad(num, CAST(greatest(4, length(num)) AS INTEGER), '0') IN
      (SELECT lpad(num, CAST(greatest(4, length(num)) AS INTEGER), '0') FROM r WHERE num IS NOT NULL)), count(*), 0 FROM k
)
SELECT strategy, matched_rows, total_rows,
  CASE WHEN total_rows > 0 THEN matched_rows / total_rows ELSE 0.0 END AS match_rate,
  row_number() OVER (ORDER BY CASE WHEN total_rows > 0 THEN matched_rows / total_rows ELSE 0.0 END DESC, tie) = 1 AS chosen
FROM s
