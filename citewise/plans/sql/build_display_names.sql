SELECT source_file, file_row,
  CASE WHEN badge IS NOT NULL AND NOT regexp_matches(base, '\([0-9]{4}\)|#[0-9]{4}') THEN base || ' (' || badge || ')' ELSE base END AS display_name
FROM (SELECT *, coalesce(CASE WHEN assignment_found THEN roster_display_name END, officer_name_raw, 'UNKNOWN OFFICER') AS base FROM {{enriched}})
