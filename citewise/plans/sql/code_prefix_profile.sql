WITH c AS (
  SELECT substr(s, 1, 1) AS prefix, s AS code
  FROM (SELECT nullif(regexp_replace(statute, '^\s+|\s+$', '', 'g'), '') AS s FROM ticket_exports) WHERE s IS NOT NULL
)
SELECT prefix, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct,
  list_slice(list_sort(list(DISTINCT code)), 1, 5) AS samples
FROM c GROUP BY prefix
