SELECT source_file, file_row,
  CAST(CASE WHEN badge IS NOT NULL THEN 25 ELSE 0 END + CASE WHEN assignment_found THEN 25 ELSE 0 END
     + CASE WHEN nullif(regexp_replace(violation_date, '^\s+|\s+$', '', 'g'), '') IS NOT NULL THEN 25 ELSE 0 END
     + CASE WHEN nullif(regexp_replace(statute, '^\s+|\s+$', '', 'g'), '') IS NOT NULL THEN 25 ELSE 0 END AS INTEGER) AS data_quality_score,
  concat_ws('; ',
    CASE WHEN badge IS NULL THEN 'MISSING_BADGE' END,
    CASE WHEN NOT assignment_found THEN 'NO_OFFICER_MATCH' END,
    CASE WHEN nullif(regexp_replace(violation_date, '^\s+|\s+$', '', 'g'), '') IS NULL THEN 'MISSING_DATE' END,
    CASE WHEN nullif(regexp_replace(statute, '^\s+|\s+$', '', 'g'), '') IS NULL THEN 'MISSING_STATUTE' END) AS data_quality_issues
FROM {{enriched}}
