SELECT source_file, file_row, badge, officer_display_name, wg2 FROM {{enriched}}
WHERE nullif(regexp_replace(officer_display_name, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
  AND NOT starts_with(officer_display_name, 'UNKNOWN') AND officer_display_name <> 'MULTIPLE OFFICERS'
  AND nullif(regexp_replace(wg2, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
  AND upper(regexp_replace(wg2, '^\s+|\s+$', '', 'g')) <> 'AGGREGATE'
