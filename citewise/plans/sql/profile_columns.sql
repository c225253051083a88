-- Export columns in table order, each unpivoted to text and profiled.
WITH v AS (
  SELECT u.column_name, u.v FROM ticket_exports e,
  LATERAL (VALUES
    ('source_file', CAST(e.source_file AS VARCHAR)),
    ('file_row', CAST(e.file_row AS VARCHAR)),
    ('ticket_number', CAST(e.ticket_number AS VARCHAR)),
    ('officer_id', CAST(e.officer_id AS VARCHAR)),
    ('officer_last_name', CAST(e.officer_last_name AS VARCHAR)),
    ('officer_first_name', CAST(e.officer_first_name AS VARCHAR)),
    ('officer_middle_initial', CAST(e.officer_middle_initial AS VARCHAR)),
    ('violation_date', CAST(e.violation_date AS VARCHAR)),
    ('charge_time', CAST(e.charge_time AS VARCHAR)),
    ('statute', CAST(e.statute AS VARCHAR)),
    ('violation_description', CAST(e.violation_description AS VARCHAR)),
    ('case_type_code', CAST(e.case_type_code AS VARCHAR)),
    ('case_status_code', CAST(e.case_status_code AS VARCHAR)),
    ('offense_street_name', CAST(e.offense_street_name AS VARCHAR)),
    ('warning_flag', CAST(e.warning_flag AS VARCHAR)),
    ('penalty', CAST(e.penalty AS VARCHAR)),
    ('court_date', CAST(e.court_date AS VARCHAR)),
    ('make_description', CAST(e.make_description AS VARCHAR)),
    ('model_year', CAST(e.model_year AS VARCHAR)),
    ('plate', CAST(e.plate AS VARCHAR)),
    ('plate_state', CAST(e.plate_state AS VARCHAR)),
    ('parking_note', CAST(e.parking_note AS VARCHAR)),
    ('jurisdiction_code', CAST(e.jurisdiction_code AS VARCHAR)),
    ('loaded_at', CAST(e.loaded_at AS VARCHAR))
  ) u(column_name, v)
)
SELECT column_name, count(v) AS non_null,
  CASE WHEN count(*) > 0 THEN 100.0 * (count(*) - count(v)) / count(*) END AS null_pct,
  count(DISTINCT v) AS distinct_values,
  coalesce(bool_and(regexp_full_match(regexp_replace(v, '^\s+|\s+$', '', 'g'), '[0-9]{1,4}')) FILTER (WHERE v IS NOT NULL), FALSE)
    AND count(v) > 0 AS looks_like_badge
FROM v GROUP BY column_name
