SELECT source_file, file_row, penalty,
  coalesce(TRY_CAST(p AS DECIMAL(18,2)), TRY_CAST(nullif(regexp_extract(p, '([-+]?[0-9]*\.?[0-9]+)', 1), '') AS DECIMAL(18,2)),
           CAST(0 AS DECIMAL(18,2))) AS amount
FROM (SELECT *, regexp_replace(replace(penalty, ',', ''), '^\s+|\s+$', '', 'g') AS p FROM ticket_exports)
