SELECT cell_id, sheet, regexp_replace(tracked_item, '^\s+|\s+$', '', 'g') AS tracked_item,
  CASE WHEN regexp_full_match(month_label, '(0[1-9]|1[0-2])-[0-9]{2}')
       THEN make_date(2000 + CAST(substr(month_label, 4, 2) AS INTEGER), CAST(substr(month_label, 1, 2) AS INTEGER), 1) END AS month_start,
  TRY_CAST(nullif(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '') AS DOUBLE) AS value
FROM metric_cells WHERE coalesce(lower(regexp_replace(tracked_item, '^\s+|\s+$', '', 'g')) <> 'grand total', TRUE)
