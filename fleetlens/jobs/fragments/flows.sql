-- Per (segment, month): install rows, installs and removals; segment 'all' included.
SELECT segment, month, sum(install_rows) AS install_rows, sum(installs) AS installs, sum(removals) AS removals
FROM (
  SELECT segment, start_month AS month, 1 AS install_rows, CASE WHEN in_use IS NOT NULL THEN 1 ELSE 0 END AS installs, 0 AS removals
  FROM installed WHERE start_month IS NOT NULL
  UNION ALL
  SELECT segment, end_month, 0, 0, CASE WHEN in_use IS NOT NULL THEN 1 ELSE 0 END
  FROM installed WHERE end_month IS NOT NULL
  UNION ALL
  SELECT 'all', start_month, 1, CASE WHEN in_use IS NOT NULL THEN 1 ELSE 0 END, 0
  FROM installed WHERE start_month IS NOT NULL
  UNION ALL
  SELECT 'all', end_month, 0, 0, CASE WHEN in_use IS NOT NULL THEN 1 ELSE 0 END
  FROM installed WHERE end_month IS NOT NULL
) e
GROUP BY segment, month
