SELECT tracked_item, value,
  CASE WHEN ends_with(tracked_item, '%') THEN
    CASE WHEN value >= 50 THEN 'A' WHEN value >= 45 THEN 'B' WHEN value >= 40 THEN 'C' WHEN value >= 35 THEN 'D' ELSE 'E' END END AS band,
  CASE WHEN ends_with(tracked_item, '%') THEN printf('%.1f', value) || '%' ELSE CAST(CAST(trunc(value) AS BIGINT) AS VARCHAR) END AS display
FROM (
  SELECT regexp_replace(tracked_item, '^\s+|\s+$', '', 'g') AS tracked_item, max(TRY_CAST(nullif(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '') AS DOUBLE)) AS value
  FROM metric_cells
  WHERE coalesce(lower(regexp_replace(tracked_item, '^\s+|\s+$', '', 'g')) <> 'grand total', TRUE) AND month_label = '12-25'
    AND TRY_CAST(nullif(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '') AS DOUBLE) IS NOT NULL
  GROUP BY 1
)
