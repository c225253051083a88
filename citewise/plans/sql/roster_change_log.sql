SELECT m.ref_number, m.badge, m.update_source,
  r.standard_name AS before_standard_name, m.standard_name AS after_standard_name,
  r.proposed_display AS before_proposed_display, m.proposed_display AS after_proposed_display,
  r.conflict_resolution AS before_conflict_resolution, m.conflict_resolution AS after_conflict_resolution,
  r.special_notes AS before_special_notes, m.special_notes AS after_special_notes
FROM {{merged_roster}} m JOIN roster r USING (ref_number)
WHERE r.standard_name IS DISTINCT FROM m.standard_name OR r.proposed_display IS DISTINCT FROM m.proposed_display
   OR r.conflict_resolution IS DISTINCT FROM m.conflict_resolution OR r.special_notes IS DISTINCT FROM m.special_notes
