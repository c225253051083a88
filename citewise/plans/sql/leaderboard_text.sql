WITH g AS (
  SELECT badge, count(*) AS n,
    regexp_replace(regexp_replace(min(officer_display_name), ' #[0-9]+|\([0-9]+\)', '', 'g'), '^\s+|\s+$', '', 'g') AS name,
    min(wg2) AS bureau
  FROM {{role_ruled}} WHERE officer_match_quality = 'DIRECT_BADGE' AND type = 'M' GROUP BY badge
), r AS (SELECT *, rank() OVER (ORDER BY n DESC) AS rk FROM g)
SELECT string_agg(name || ' (' || coalesce(bureau, '') || '): ' || CAST(n AS VARCHAR), chr(10) ORDER BY n DESC, name, badge) AS leaderboard,
  CAST(count(*) AS INTEGER) AS officers
FROM r WHERE rk <= 5
