-- Every week against the week seven days earlier, when that week exists.
SELECT c.week_start, c.company, c.rp_code, c.biz_no, c.units AS curr_units,
       CAST(coalesce(p.units, 0) AS BIGINT) AS prev_units,
       CAST(greatest(c.units - coalesce(p.units, 0), 0) AS BIGINT) AS installs,
       CAST(greatest(coalesce(p.units, 0) - c.units, 0) AS BIGINT) AS removals
FROM weekly_clean c
LEFT JOIN weekly_clean p
  ON p.week_start = c.week_start - INTERVAL 7 DAY AND c.company IS NOT DISTINCT FROM p.company
WHERE c.week_start - INTERVAL 7 DAY IN (SELECT week_start FROM weekly_clean)
