-- Current week (2024-07-29) rows against the previous week (2024-07-22) by exact name.
SELECT c.company, c.rp_code, c.biz_no, c.units AS curr_units,
       CAST(coalesce(p.units, 0) AS BIGINT) AS prev_units,
       CAST(CASE WHEN c.units - coalesce(p.units, 0) > 0 THEN c.units - coalesce(p.units, 0) ELSE 0 END AS BIGINT) AS installs,
       CAST(CASE WHEN coalesce(p.units, 0) - c.units > 0 THEN coalesce(p.units, 0) - c.units ELSE 0 END AS BIGINT) AS removals
FROM (SELECT * FROM weekly_clean WHERE week_start = DATE '2024-07-29') c
LEFT JOIN (SELECT * FROM weekly_clean WHERE week_start = DATE '2024-07-22') p
  ON c.company IS NOT DISTINCT FROM p.company
