WITH idx AS (
  SELECT key, max(ref_number) AS ref FROM (
    SELECT ref_number, unnest([raw, lpad(raw, CAST(greatest(4, length(raw)) AS INTEGER), '0'),
                               nullif(regexp_replace(split_part(raw, '.', 1), '^0+(.)', '\1'), '')]) AS key
    FROM (SELECT ref_number, nullif(regexp_replace(badge_number, '^\s+|\s+$', '', 'g'), '') AS raw FROM roster WHERE badge_number IS NOT NULL)
  ) WHERE key IS NOT NULL GROUP BY key
), t AS (
  SELECT source_file, file_row, v AS k1, nullif(ltrim(v, '0'), '') AS k2,
    lpad(v, CAST(greatest(4, length(v)) AS INTEGER), '0') AS k3,
    nullif(regexp_replace(split_part(v, '.', 1), '^0+(.)', '\1'), '') AS k4,
    lpad(nullif(regexp_replace(split_part(v, '.', 1), '^0+(.)', '\1'), ''), CAST(greatest(4, length(nullif(regexp_replace(split_part(v, '.', 1), '^0+(.)', '\1'), ''))) AS INTEGER), '0') AS k5
  FROM (SELECT *, nullif(regexp_replace(officer_id, '^\s+|\s+$', '', 'g'), '') AS v FROM ticket_exports)
)
SELECT source_file, file_row, coalesce(i1.ref, i2.ref, i3.ref, i4.ref, i5.ref) AS matched_ref_number,
  CASE WHEN i1.ref IS NOT NULL THEN 'RAW' WHEN i2.ref IS NOT NULL THEN 'STRIPPED' WHEN i3.ref IS NOT NULL THEN 'PADDED'
       WHEN i4.ref IS NOT NULL THEN 'INTEGER' WHEN i5.ref IS NOT NULL THEN 'PADDED_INTEGER' END AS matched_form
FROM t LEFT JOIN idx i1 ON t.k1 = i1.key LEFT JOIN idx i2 ON t.k2 = i2.key LEFT JOIN idx i3 ON t.k3 = i3.key
  LEFT JOIN idx i4 ON t.k4 = i4.key LEFT JOIN idx i5 ON t.k5 = i5.key
