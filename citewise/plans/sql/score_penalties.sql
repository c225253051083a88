SELECT source_file, file_row, s AS data_quality_score,
  CASE WHEN s >= 80 THEN 'High' WHEN s < 60 THEN 'Low' ELSE 'Medium' END AS data_quality_tier
FROM (SELECT *, CAST(greatest(0, 100 - CASE WHEN ticket_number IS NULL THEN 30 ELSE 0 END
                                   - CASE WHEN assignment_found THEN 0 ELSE 20 END) AS INTEGER) AS s FROM {{enriched}})
