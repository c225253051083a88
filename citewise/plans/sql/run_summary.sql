SELECT count(*) AS total_rows, min(issue_date) AS first_date, max(issue_date) AS last_date,
  count(DISTINCT badge) AS distinct_officers,
  count(*) FILTER (WHERE officer_match_quality = 'DIRECT_BADGE') AS matched_rows,
  count(*) FILTER (WHERE officer_match_quality = 'NO_MATCH') AS unmatched_rows,
  count(*) FILTER (WHERE type = 'M') AS moving_rows, count(*) FILTER (WHERE type = 'P') AS parking_rows,
  count(*) FILTER (WHERE type = 'C') AS complaint_rows,
  count(*) FILTER (WHERE coalesce(regexp_matches(officer_last_name, '\s'), FALSE)) AS name_anomalies,
  avg(CASE WHEN badge IS NOT NULL THEN 25 ELSE 0 END + CASE WHEN assignment_found THEN 25 ELSE 0 END
     + CASE WHEN nullif(regexp_replace(violation_date, '^\s+|\s+$', '', 'g'), '') IS NOT NULL THEN 25 ELSE 0 END
     + CASE WHEN nullif(regexp_replace(statute, '^\s+|\s+$', '', 'g'), '') IS NOT NULL THEN 25 ELSE 0 END) AS mean_quality_score
FROM {{enriched}}
